"""Reports on the small invented restaurant against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brasserie.operators import orders, quality, reports, seating, sectors
from tests.restaurant import frames


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def chain(t):
    return t["reservation"], t["reservation_order"], t["meal_order"], t["order_line"], t["dish"]


def test_dish_popularity(t):
    rows = {r.dish_name: r.total_quantity for r in reports.dish_popularity(t["order_line"], t["dish"]).collect()}
    assert rows == {f"dish-{i}": n for i, n in enumerate([6, 4, 8, 5, 7, 5, 15, 2, 1], 1)}


def test_revenue_and_profit(t):
    assert one(reports.total_revenue(t["meal_order"])).revenue == Decimal("379.40")
    assert one(reports.profit_after_payroll(t["meal_order"], t["employee"])).profit == Decimal("-5470.60")
    monthly = reports.monthly_profit(t["meal_order"], t["employee"]).collect()
    assert sorted((r.month, r.revenue, r.payroll, r.profit) for r in monthly) == [
        (dt.date(2024, 5, 1), Decimal("237.00"), Decimal("5850.00"), Decimal("-5613.00")),
        (dt.date(2024, 6, 1), Decimal("142.40"), Decimal("5850.00"), Decimal("-5707.60")),
    ]


def test_bookings(t):
    sectors_ = {r.sector: r.reservations for r in reports.sector_popularity(t["reservation"]).collect()}
    assert sectors_ == {"Etage": 2, "Interieur": 3, "Terasse": 1}
    assert one(reports.average_party_size(t["reservation"])).avg_party_size == 4
    assert [r.reservation_id for r in reports.reservations_on_day(t["reservation"]).collect()] == [6]
    assert one(reports.lunch_reservation_count(t["reservation"])).reservations == 4
    assert one(reports.dinner_reservation_count(t["reservation"])).reservations == 2


def test_staff(t):
    tips = {
        r.employee_id: r.total_tips for r in reports.employee_tips_all(t["employee"], t["order_service"]).collect()
    }
    assert tips == {1: Decimal("3.00"), 2: Decimal("6.50"), 3: Decimal("12.00")}
    row = one(reports.employee_tips(t["employee"], t["order_service"], 2))
    assert (row.last_name, row.total_tips) == ("Okoye", Decimal("6.50"))
    assert reports.employee_tips(t["employee"], t["order_service"], 99).count() == 0
    assert one(reports.employee_detail(t["employee"], 3)).first_name == "Rui"


def test_seating(t):
    cap = one(reports.seating_capacity(t["dining_table"]))
    assert (cap.table_count, cap.seat_count) == (8, 26)
    assigned = one(reports.assigned_table_count(t["table_assignment"]))
    assert (assigned.assignments, assigned.distinct_tables) == (7, 6)
    assert one(reports.released_seats(t["table_assignment"], t["dining_table"])).released_seats == 20
    turnover = reports.table_turnover(t["table_assignment"], dt.date(2024, 5, 4)).collect()
    noon = dt.datetime(2024, 5, 4, 12, 15)
    assert sorted((r.table_id, r.started_at, r.reservations) for r in turnover) == [(1, noon, 1), (2, noon, 1), (4, noon, 1)]


def test_dish_hours(t):
    by_hour = reports.dish_orders_by_hour(t["meal_order"], t["order_line"], t["dish"], "dish-3").collect()
    assert sorted((r.hour, r.order_lines) for r in by_hour) == [("12", 2), ("13", 1), ("20", 1)]
    peak = reports.dish_peak_hour(t["meal_order"], t["order_line"], t["dish"]).where(F.col("dish_name") == "dish-3")
    assert [(r.hour, r.order_lines) for r in peak.collect()] == [("12", 2)]


def test_categories(t):
    counted = one(reports.category_order_count(t["meal_order"], t["order_line"], t["dish"], "entree"))
    assert (counted.order_lines, counted.distinct_orders) == (4, 3)
    assert one(reports.dish_revenue(t["order_line"], t["dish"], "dish-3")).revenue == Decimal("104.00")
    assert one(reports.category_revenue(t["order_line"], t["dish"], "boisson")).revenue == Decimal("37.50")


def test_sector_chain(t):
    assert sectors.sector_order_lines(*chain(t)).count() == 17
    assert [r.dish_name for r in sectors.dishes_matching_sector_count(*chain(t)).collect()] == ["dish-7"]
    assert {r.dish_name for r in sectors.dishes_in_all_sectors(*chain(t)).collect()} == {"dish-3", "dish-7"}


def test_menu_order(t):
    ranks = [r.course_rank for r in reports.menu(t["dish"]).collect()]
    assert ranks == [1] * 2 + [2] * 3 + [3] * 2 + [4] * 3


def test_availability(t):
    result = seating.admit_by_availability(t["reservation"], t["table_assignment"], t["dining_table"])
    free = {r.reservation_id: r.free_seats for r in result.collect()}
    # Booking 2 is not busy for itself; booking 1 holds table 1 at that time.
    assert free[2] == 24
    # Booking 4 never gave table 6 back.
    assert free[4] == 26 and free[5] == 22
    probe = t["reservation"].sparkSession.createDataFrame(
        [(100, None, 20, dt.datetime(2024, 5, 4, 13, 30), "Etage"), (101, None, 23, dt.datetime(2024, 5, 11, 20, 30), "Etage")],
        t["reservation"].schema,
    )
    probed = {
        r.reservation_id: (r.free_seats, r.admitted)
        for r in seating.admit_by_availability(probe, t["table_assignment"], t["dining_table"]).collect()
    }
    assert probed == {100: (20, True), 101: (22, False)}


def test_order_lines_removal(t):
    keys = t["order_line"].sparkSession.createDataFrame([(1, 3)], "order_id long, dish_id long")
    totals, remaining = orders.order_totals_remove(t["meal_order"], t["order_line"], keys, t["dish"])
    assert {r.order_id: r.total for r in totals.collect()}[1] == Decimal("13.10")
    assert remaining.count() == 16


def test_clean_fixture_has_no_violations(t):
    for rule in ("ch01", "ch02", "ch03", "ch04", "ch05", "ch06", "ch08", "ch09", "ch10", "ch11"):
        table = quality.CHECKS_BY_RULE[rule].table
        assert quality.violations(t[table], rule).count() == 0, rule
    assert seating.check_assignment_interval(t["table_assignment"], t["reservation"]).count() == 0
    assert quality.primary_key_violations(t).count() == 0
    assert quality.foreign_key_violations(t).count() == 0
    assert quality.length_violations(t).count() == 0
    assert orders.order_total_drift(t["meal_order"], t["order_line"], t["dish"]).count() == 0
