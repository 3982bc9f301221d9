"""Every runnable query against its DuckDB statement on the smallest data folder.

Rows are compared as multisets, with column names, after normalizing
decimals, floats and arrays.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb
import pytest

from brasserie.operators import access, bookings, demand, ids, orders, quality, reports, seating, sectors, utilisation
from brasserie.plans import intake
from brasserie.plans import queries as q
from brasserie.sources import tables
from brasserie.streaming import dish_popularity as stream_dishes
from brasserie.streaming import hourly_order_flow
from brasserie.streaming import sector_revenue as streamed_sectors
from brasserie.streaming import order_totals as stream_totals

TABLES = [
    "reservation", "dining_table", "meal_order", "dish", "employee", "order_service", "table_assignment",
    "order_line", "reservation_order", "booking_intake", "line_change", "access_grant",
]

CASES = {
    "check_table_seats": (q.check_table_seats, quality.CHECK_TABLE_SEATS_SQL),
    "check_minimum_salary": (q.check_minimum_salary, quality.CHECK_MINIMUM_SALARY_SQL),
    "check_email": (q.check_email, quality.CHECK_EMAIL_SQL),
    "check_dish_category": (q.check_dish_category, quality.CHECK_DISH_CATEGORY_SQL),
    "check_quantity": (q.check_quantity, quality.CHECK_QUANTITY_SQL),
    "check_tip": (q.check_tip, quality.CHECK_TIP_SQL),
    "check_assignment_interval": (q.check_assignment_interval, seating.CHECK_ASSIGNMENT_INTERVAL_SQL),
    "check_service_hours": (q.check_service_hours, quality.CHECK_SERVICE_HOURS_SQL),
    "check_party_size": (q.check_party_size, quality.CHECK_PARTY_SIZE_SQL),
    "check_sector": (q.check_sector, quality.CHECK_SECTOR_SQL),
    "check_dish_price": (q.check_dish_price, quality.CHECK_DISH_PRICE_SQL),
    "booking_intake_batch": (q.booking_intake_batch, bookings.BOOKING_INTAKE_SQL),
    "booking_intake_stream": (q.booking_intake_stream, bookings.BOOKING_INTAKE_SQL),
    "assignment_intake": (q.assignment_intake, seating.ASSIGNMENT_INTAKE_SQL),
    "order_totals_stream": (q.order_totals_stream, stream_totals.ORDER_TOTALS_STREAM_SQL),
    "staff_tip_extracts": (q.staff_tip_extracts, access.STAFF_TIP_EXTRACTS_SQL),
    "staff_record_extracts": (q.staff_record_extracts, access.STAFF_RECORD_EXTRACTS_SQL),
    "typed_table_load": (q.typed_table_load, tables.TYPED_TABLE_LOAD_SQL),
    "sector_order_lines": (q.sector_order_lines, sectors.SECTOR_ORDER_LINES_SQL),
    "dishes_matching_sector_count": (q.dishes_matching_sector_count, sectors.DISHES_MATCHING_SECTOR_COUNT_SQL),
    "dishes_in_all_sectors": (q.dishes_in_all_sectors, sectors.DISHES_IN_ALL_SECTORS_SQL),
    "employee_tips_all": (q.employee_tips_all, reports.EMPLOYEE_TIPS_ALL_SQL),
    "dish_revenue_all": (q.dish_revenue_all, reports.DISH_REVENUE_ALL_SQL),
    "category_revenue_all": (q.category_revenue_all, reports.CATEGORY_REVENUE_ALL_SQL),
    "sector_revenue": (q.sector_revenue, sectors.SECTOR_REVENUE_SQL),
    "sector_revenue_by_order": (q.sector_revenue_by_order, sectors.SECTOR_REVENUE_SQL),
    "monthly_dish_popularity": (q.monthly_dish_popularity, reports.MONTHLY_DISH_POPULARITY_SQL),
    "table_turnover_by_day": (q.table_turnover_by_day, reports.TABLE_TURNOVER_BY_DAY_SQL),
    "daily_service_counts": (q.daily_service_counts, reports.DAILY_SERVICE_COUNTS_SQL),
    "sector_dish_matrix": (q.sector_dish_matrix, sectors.SECTOR_DISH_MATRIX_SQL),
    "primary_key_violations": (q.primary_key_violations, quality.PRIMARY_KEY_VIOLATIONS_SQL),
    "foreign_key_violations": (q.foreign_key_violations, quality.FOREIGN_KEY_VIOLATIONS_SQL),
    "length_violations": (q.length_violations, quality.LENGTH_VIOLATIONS_SQL),
    "dish_popularity": (q.dish_popularity, reports.DISH_POPULARITY_SQL),
    "total_revenue": (q.total_revenue, reports.TOTAL_REVENUE_SQL),
    "profit_after_payroll": (q.profit_after_payroll, reports.PROFIT_AFTER_PAYROLL_SQL),
    "monthly_profit": (q.monthly_profit, reports.MONTHLY_PROFIT_SQL),
    "sector_popularity": (q.sector_popularity, reports.SECTOR_POPULARITY_SQL),
    "average_party_size": (q.average_party_size, reports.AVERAGE_PARTY_SIZE_SQL),
    "employee_tips": (q.employee_tips, reports.EMPLOYEE_TIPS_SQL),
    "seating_capacity": (q.seating_capacity, reports.SEATING_CAPACITY_SQL),
    "assigned_table_count": (q.assigned_table_count, reports.ASSIGNED_TABLE_COUNT_SQL),
    "released_seats": (q.released_seats, reports.RELEASED_SEATS_SQL),
    "dish_orders_by_hour": (q.dish_orders_by_hour, reports.DISH_ORDERS_BY_HOUR_SQL),
    "dish_peak_hour": (q.dish_peak_hour, reports.DISH_PEAK_HOUR_SQL),
    "table_turnover": (q.table_turnover, reports.TABLE_TURNOVER_SQL),
    "category_order_count": (q.category_order_count, reports.CATEGORY_ORDER_COUNT_SQL),
    "dish_revenue": (q.dish_revenue, reports.DISH_REVENUE_SQL),
    "category_revenue": (q.category_revenue, reports.CATEGORY_REVENUE_SQL),
    "menu": (q.menu, reports.MENU_SQL),
    "employee_detail": (q.employee_detail, reports.EMPLOYEE_DETAIL_SQL),
    "reservations_on_day": (q.reservations_on_day, reports.RESERVATIONS_ON_DAY_SQL),
    "lunch_reservation_count": (q.lunch_reservation_count, reports.LUNCH_RESERVATION_COUNT_SQL),
    "dinner_reservation_count": (q.dinner_reservation_count, reports.DINNER_RESERVATION_COUNT_SQL),
    "apply_service_defaults": (q.apply_service_defaults, bookings.APPLY_SERVICE_DEFAULTS_SQL),
    "update_reservations": (q.update_reservations, bookings.UPDATE_RESERVATIONS_SQL),
    "delete_reservations": (q.delete_reservations, bookings.DELETE_RESERVATIONS_SQL),
    "assign_ids": (q.assign_ids, ids.ASSIGN_IDS_SQL),
    "admit_by_availability": (q.admit_by_availability, seating.ADMIT_BY_AVAILABILITY_SQL),
    "order_total_drift": (q.order_total_drift, orders.ORDER_TOTAL_DRIFT_SQL),
    "double_booked_tables": (q.double_booked_tables, seating.DOUBLE_BOOKED_TABLES_SQL),
    "stream_dish_popularity": (q.stream_dish_popularity, stream_dishes.STREAM_DISH_POPULARITY_SQL),
    "hourly_seat_occupancy": (q.hourly_seat_occupancy, seating.HOURLY_SEAT_OCCUPANCY_SQL),
    "employee_monthly_tips": (q.employee_monthly_tips, reports.EMPLOYEE_MONTHLY_TIPS_SQL),
    "order_totals_add": (q.order_totals_add, orders.ORDER_TOTALS_ADD_SQL),
    "order_totals_remove": (q.order_totals_remove, orders.ORDER_TOTALS_REMOVE_SQL),
    "admit_reservations": (q.admit_reservations, seating.ADMIT_RESERVATIONS_SQL),
    "sector_monthly_bookings": (q.sector_monthly_bookings, reports.SECTOR_MONTHLY_BOOKINGS_SQL),
    "master_data_intake": (q.master_data_intake, intake.MASTER_DATA_INTAKE_SQL),
    "order_intake": (q.order_intake, intake.ORDER_INTAKE_SQL),
    "dish_pairs": (q.dish_pairs, demand.DISH_PAIRS_SQL),
    "table_utilisation": (q.table_utilisation, utilisation.TABLE_UTILISATION_SQL),
    "takings_cube": (q.takings_cube, sectors.TAKINGS_CUBE_SQL),
    "hourly_order_flow": (q.hourly_order_flow, hourly_order_flow.HOURLY_ORDER_FLOW_SQL),
    "stream_sector_revenue": (q.stream_sector_revenue, streamed_sectors.SECTOR_REVENUE_STREAM_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    return collections.Counter(tuple(_norm(x) for x in r) for r in records)


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    """The smallest scale folder, and the small copy with NULLs and repeated keys when present."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def duck(data_dir):
    return _duck(data_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, duck, data_dir, name):
    run, sql = CASES[name]
    df = run(spark, data_dir)
    got = _rows(df.collect())
    cur = duck.execute(sql)
    want = _rows(cur.fetchall())
    assert df.columns == [d[0] for d in cur.description]
    assert got == want
