"""Boundaries, NULLs, empty tables and every rejection path of the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brasserie.functions import parse_booking_time, parse_whole_int
from brasserie.functions.parsing import blank_to_null, strip_blanks
from brasserie.operators import access, bookings, ids, quality, reports, seating, sectors
from brasserie.schema import BOOKING_INTAKE
from brasserie.plans import jobs
from tests.restaurant import frame, frames

D = Decimal


def ts(h, m, day=5):
    return dt.datetime(2023, 1, day, h, m)


def test_service_hour_boundaries(spark):
    rows = [(i, "g", 2, ts(h, m), "Etage") for i, (h, m) in enumerate(
        [(10, 59), (15, 0), (18, 59), (23, 0), (11, 0), (14, 59), (19, 0), (22, 59)])]
    rows.append((99, "g", 2, None, "Etage"))
    failing = {r.reservation_id for r in quality.check_service_hours(frame(spark, "reservation", rows)).collect()}
    assert failing == {0, 1, 2, 3}


def test_each_check_fails_and_passes(spark):
    tables = frame(spark, "dining_table", [(1, 3), (2, 2), (3, None), (4, 0)])
    assert {r.table_id for r in quality.check_table_seats(tables).collect()} == {1, 4}
    staff = frame(spark, "employee", [
        (1, "a", "b", None, D("1499.99"), None, None, None, None, "x@y"),
        (2, "a", "b", None, D("1500.00"), None, None, None, None, "no-at"),
        (3, "a", "b", None, None, None, None, None, None, "@"),
        (4, "a", "b", None, D("2000.00"), None, None, None, None, ""),
        (5, "a", "b", None, D("2000.00"), None, None, None, None, None),
    ])
    assert {r.employee_id for r in quality.check_minimum_salary(staff).collect()} == {1}
    assert {r.employee_id for r in quality.check_email(staff).collect()} == {2, 4}
    menu = frame(spark, "dish", [
        (1, "a", D("0.00"), "Dessert"), (2, "b", D("1.00"), "dessert"), (3, "c", None, None), (4, "d", D("-1"), "plat"),
    ])
    assert {r.dish_id for r in quality.check_dish_category(menu).collect()} == {1, 4}
    assert {r.dish_id for r in quality.check_dish_price(menu).collect()} == {1, 4}
    lines = frame(spark, "order_line", [(1, 1, 0), (1, 2, 1), (1, 3, None), (2, 1, -2), (2, 1, -2)])
    assert quality.check_quantity(lines).count() == 3
    tips = frame(spark, "order_service", [(1, 1, D("-0.01")), (1, 2, D("0")), (1, 3, None)])
    assert [r.order_id for r in quality.check_tip(tips).collect()] == [1]
    bookings_ = frame(spark, "reservation", [
        (1, "g", 0, ts(12, 0), "Terrasse"), (2, "g", None, ts(12, 0), None), (3, "g", 1, ts(12, 0), "Etage "),
        (4, "g", -1, ts(12, 0), "etage"), (5, "g", 2, ts(12, 0), "Terasse"),
    ])
    assert {r.reservation_id for r in quality.check_party_size(bookings_).collect()} == {1, 4}
    assert {r.reservation_id for r in quality.check_sector(bookings_).collect()} == {1, 3, 4}


def test_assignment_start_from_booking(spark):
    res = frame(spark, "reservation", [
        (1, "g", 2, ts(12, 0), "Etage"),
        (2, "g", 2, ts(12, 0), "Etage"), (2, "g", 3, ts(13, 0), "Etage"),  # disagreeing repeats
        (3, "g", 2, None, "Etage"),
    ])
    ta = frame(spark, "table_assignment", [
        (1, 10, None, ts(12, 0)),  # start equals end: fails
        (1, 11, None, ts(11, 0)),
        (1, 12, ts(9, 0), ts(13, 0)),  # stored start is replaced; passes
        (2, 10, None, ts(11, 0)),  # ambiguous booking: no start, passes
        (4, 10, None, ts(11, 0)),  # unknown booking: passes
        (3, 10, None, ts(11, 0)),  # booking without a time: passes
    ])
    bad = sorted((r.reservation_id, r.table_id, r.started_at) for r in
                 seating.check_assignment_interval(ta, res).collect())
    assert bad == [(1, 10, ts(12, 0)), (1, 11, ts(12, 0))]
    dining = frame(spark, "dining_table", [(10, 2), (11, 2), (12, 4)])
    more = ta.unionByName(frame(spark, "table_assignment", [(1, None, None, None), (1, 12, None, None)]))
    out = {(r.reservation_id, r.table_id, r.ended_at): (r.accepted, tuple(r.reasons)) for r in
           seating.assignment_intake(more, res, dining).collect()}
    assert out[(1, 10, ts(12, 0))] == (False, ("bad_interval",))
    assert out[(1, 12, ts(13, 0))] == (False, ("duplicate_key",))
    assert out[(2, 10, ts(11, 0))] == (False, ("ambiguous_reservation",))
    assert out[(4, 10, ts(11, 0))] == (False, ("unknown_reservation",))
    assert out[(3, 10, ts(11, 0))] == (True, ())
    assert out[(1, None, None)] == (False, ("null_table",))


def test_key_reference_and_width_rules(spark):
    res = frame(spark, "reservation", [
        (1, "a" * 21, 2, None, None), (1, "b", 2, None, None), (2, "😀" * 20, 2, None, "x" * 20),
    ])
    links = frame(spark, "reservation_order", [(5, 1), (5, 1), (6, 9)])
    t = frames(spark)
    t["reservation"] = res
    t["reservation_order"] = links
    t["meal_order"] = frame(spark, "meal_order", [(5, None, None)])
    pk = {(r.table_name, r.key_text): (r.row_count, r.reason) for r in quality.primary_key_violations(t).collect()}
    assert pk[("reservation", "1")] == (2, "duplicate")
    assert pk[("reservation_order", "5|1")] == (2, "duplicate")
    nulls = quality.key_violations(frame(spark, "order_line", [(None, 1, 1), (None, 1, 2)]), "order_line",
                                   ("order_id", "dish_id")).collect()
    assert [(r.key_text, r.row_count, r.reason) for r in nulls] == [("NULL|1", 2, "null_key")]
    fk = {(r.child_table, r.child_column, r.missing_id): r.child_rows for r in
          quality.foreign_key_violations(t).collect() if r.child_table == "reservation_order"}
    assert fk == {("reservation_order", "order_id", 6): 1, ("reservation_order", "reservation_id", 9): 1}
    widths = [(r.row_id, r.column_name, r.length) for r in quality.length_violations(t).collect()
              if r.table_name == "reservation"]
    assert widths == [(1, "guest_name", 21)]


def test_empty_tables(spark):
    empty = {name: frame(spark, name, []) for name in frames(spark)}
    assert reports.total_revenue(empty["meal_order"]).collect()[0].revenue is None
    assert reports.profit_after_payroll(empty["meal_order"], empty["employee"]).collect()[0].profit is None
    cap = reports.seating_capacity(empty["dining_table"]).collect()[0]
    assert (cap.table_count, cap.seat_count) == (0, None)
    assert reports.released_seats(empty["table_assignment"], empty["dining_table"]).collect()[0].released_seats is None
    batch = spark.createDataFrame([(5,), (9,)], "arrival_seq long")
    numbered = ids.assign_ids(batch, empty["reservation"], "reservation_id", ["arrival_seq"]).collect()
    assert sorted((r.arrival_seq, r.reservation_id) for r in numbered) == [(5, 1), (9, 2)]
    cand = frame(spark, "reservation", [(1, "g", 500, ts(12, 0), "Etage")])
    admitted = seating.admit_reservations(cand, empty["table_assignment"], empty["dining_table"]).collect()[0]
    assert admitted.admitted and admitted.error_code is None


def test_grouping_edges(spark):
    menu = frame(spark, "dish", [(1, "same", D("2"), "boisson"), (2, "same", D("3"), "boisson")])
    lines = frame(spark, "order_line", [(1, 1, 2), (1, 2, 1), (2, 2, None), (3, 77, 5)])
    pop = reports.dish_popularity(lines, menu).collect()
    assert [(r.dish_name, r.total_quantity) for r in pop] == [("same", 3)]
    res = frame(spark, "reservation", [(1, "g", 2, None, None), (2, "g", 3, None, "Etage")])
    assert {r.sector: r.reservations for r in reports.sector_popularity(res).collect()} == {None: 0, "Etage": 1}
    assert reports.average_party_size(res).collect()[0].avg_party_size == 3


def test_order_linked_to_two_bookings(spark):
    t = frames(spark)
    extra = t["reservation_order"].unionByName(frame(spark, "reservation_order", [(1, 2)]))
    chain = sectors.sector_order_lines(t["reservation"], extra, t["meal_order"], t["order_line"], t["dish"])
    assert chain.count() == 17 + 3


def test_defaults(spark):
    with_tip = frame(spark, "order_service", [(1, 1, None), (1, 2, D("3.00"))])
    assert [r.tip for r in bookings.apply_defaults(with_tip, "order_service").collect()] == [None, D("3.00")]
    without = with_tip.drop("tip")
    assert [r.tip for r in bookings.apply_defaults(without, "order_service").collect()] == [D("0.00"), D("0.00")]


def test_update_and_delete(spark):
    t = frames(spark)
    res = t["reservation"].unionByName(frame(spark, "reservation", [
        (20, "g", 2, ts(12, 0), "Terrasse"), (21, "g", 2, ts(16, 0), "Terrasse"), (22, "g" * 21, 2, ts(12, 0), "Terrasse"),
    ]))
    out = {r.reservation_id: (r.sector, r.status, tuple(r.failed_rules)) for r in
           bookings.update_reservations(res, F.col("sector") == "Terrasse", {"sector": F.lit("Terasse")}).collect()}
    assert out[20] == ("Terasse", "updated", ())
    assert out[21] == ("Terrasse", "rejected", ("outside_hours",))
    assert out[22] == ("Terrasse", "rejected", ("name_too_long",))
    assert out[1][1] == "unchanged"
    status = {r.reservation_id: r.status for r in bookings.delete_reservations(
        t["reservation"], F.col("reservation_id").isin(1, 6), [t["table_assignment"], t["reservation_order"]]
    ).collect()}
    assert (status[1], status[6], status[2]) == ("blocked", "deleted", "kept")


def test_principal_extracts(spark, scratch):
    grants = frame(spark, "access_grant", [
        ("ann", "tips", 1), ("ann", "tips", 1), ("boss", "tips", None), ("boss", "tips", 2), ("eve", "staff_record", 3),
        ("ghost", "tips", 999),
    ])
    service = frame(spark, "order_service", [(1, 1, D("1")), (1, 1, D("1")), (2, 2, D("2"))])
    rows = sorted((r.principal, r.employee_id) for r in access.staff_tip_extracts(grants, service).collect())
    assert rows == [("ann", 1), ("ann", 1), ("boss", 1), ("boss", 1), ("boss", 2)]
    wider = grants.unionByName(frame(spark, "access_grant", [("audit", "tips", None), ("audit", "tips", 1)]))
    shipped = sorted((r.principal, r.employee_id) for r in access.entitled_rows(service, wider, "tips").collect())
    assert shipped == sorted(rows + [("audit", 1), ("audit", 1), ("audit", 2)])
    written = jobs.run_extracts(service, wider, "tips", f"{scratch}/tips", rows_per_file=1)
    assert sorted((r.principal, r.employee_id) for r in written.collect()) == shipped
    assert spark.read.parquet(f"{scratch}/tips/principal=boss").count() == 3


def test_parsing(spark):
    raw = ["05-01-2023 14:15", "5-01-2023 14:15", "31-02-2023 12:00", "2023-01-05T14:15", "", None,
           "12/05/2024 12:15", "05-01-2023 24:00", "05-01-2023 12:00\n", "29-02-2024 11:00", "demain midi"]
    df = spark.createDataFrame([(x,) for x in raw], "s string")
    got = [r.t for r in df.select(parse_booking_time(blank_to_null(F.col("s"))).alias("t")).collect()]
    assert got == [dt.datetime(2023, 1, 5, 14, 15), None, None, None, None, None, None, None, None,
                   dt.datetime(2024, 2, 29, 11, 0), None]
    sizes = [" 4", "4.5", "deux", "", "-3", "0", "+2", "99999999999", None, "   "]
    df = spark.createDataFrame([(x,) for x in sizes], "s string")
    got = [r.p for r in df.select(parse_whole_int(blank_to_null(strip_blanks(F.col("s")))).alias("p")).collect()]
    assert got == [4, None, None, None, -3, 0, 2, None, None, None]


@pytest.mark.parametrize(
    "record, reasons",
    [
        (("Ana", "2", "05-01-2023 12:00", "Etage"), ()),
        (("Ana", "deux", "05-01-2023 12:00", "Etage"), ("bad_party_size",)),
        (("Ana", "2", "05/01/2023 12:00", "Etage"), ("bad_time",)),
        (("A" * 21, "2", "05-01-2023 12:00", "Etage"), ("name_too_long",)),
        (("Ana", "2", "05-01-2023 12:00", "Terrasse du jardin fleuri"), ("bad_sector", "sector_too_long")),
        (("Ana", "2", "05-01-2023 16:00", "Etage"), ("outside_hours",)),
        (("Ana", "0", "05-01-2023 12:00", "etage"), ("bad_sector", "party_not_positive")),
        (("Ana", "37", "05-01-2023 12:00", "Etage"), ("no_capacity",)),
        (("", "", "", ""), ()),
        (("Ana", "  ", "05-01-2023 12:00", "Etage"), ("bad_party_size",)),
    ],
)
def test_intake_reasons(spark, record, reasons):
    t = frames(spark)
    raw = spark.createDataFrame([(1, dt.datetime(2023, 1, 1), "42", *record)], BOOKING_INTAKE)
    row = bookings.intake_bookings(raw, t["reservation"], t["table_assignment"], t["dining_table"]).collect()[0]
    assert tuple(row.reasons) == reasons
    assert row.accepted == (not reasons)
    assert row.reservation_id == (7 if not reasons else None)


def test_intake_numbering_skips_rejected(spark):
    t = frames(spark)
    raw = spark.createDataFrame(
        [(i, dt.datetime(2023, 1, 1), None, "Ana", size, "05-01-2023 12:00", "Etage")
         for i, size in [(10, "2"), (11, "x"), (12, "3"), (13, "3")]],
        BOOKING_INTAKE,
    )
    got = {r.arrival_seq: r.reservation_id for r in
           bookings.intake_bookings(raw, t["reservation"], t["table_assignment"], t["dining_table"]).collect()}
    assert got == {10: 7, 11: None, 12: 8, 13: 9}


def test_keys_are_counted_in_tasks_of_limited_size(spark):
    rows = spark.range(1000).selectExpr("id % 990 AS order_id", "id % 7 AS dish_id")
    spread = quality.spread_by_key(rows, ("order_id",), rows_per_task=100).withColumn("task", F.spark_partition_id())
    sizes = spread.groupBy("task").count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) < 200
    assert spread.select("order_id", "task").distinct().count() == 990


def test_references_are_compared_in_tasks_of_limited_size(spark, monkeypatch, capsys):
    spread = quality.spread_by_key
    monkeypatch.setattr(quality, "spread_by_key", lambda df, key: spread(df, key, rows_per_task=100))
    # One missing value is carried by many rows.
    child = spark.range(1000).selectExpr("if(id < 300, 5000, id) AS order_id")
    parent = spark.range(998).withColumnRenamed("id", "order_id")
    missing = quality.reference_violations(child, parent, "order_id", "order_id")
    assert sorted(map(tuple, missing.collect())) == [(998, 1), (999, 1), (5000, 300)]
    missing.explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan and "Join" not in plan


def test_extracts_of_many_principals_are_written_by_many_tasks(spark, scratch):
    service = frame(spark, "order_service", [(i, 1, D("1.00")) for i in range(40)])
    grants = frame(spark, "access_grant", [(f"p{i}", "tips", i) for i in range(40)])
    written = jobs.run_extracts(service, grants, "tips", f"{scratch}/tips", files_per_task=4)
    assert sorted((r.principal, r.employee_id) for r in written.collect()) == sorted((f"p{i}", i) for i in range(40))
    files = [f.rsplit("/", 2)[1:] for f in written.inputFiles()]
    assert len({principal for principal, _ in files}) == 40
    assert len({name.split("-")[1] for _, name in files}) > 4
