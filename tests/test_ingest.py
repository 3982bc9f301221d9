"""Generic intake of raw text records for the stored tables."""

from __future__ import annotations

from decimal import Decimal

from brasserie.operators.ingest import ingest_records, parse_records
from tests.restaurant import frames


def _raw(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(["arrival_seq long"] + [f"{c} string" for c in columns]))


def test_dish_records_get_ids_and_reasons(spark):
    t = frames(spark)
    raw = _raw(spark, ["dish_id", "dish_name", "price", "category"], [
        (1, "99", "Soupe", "6.50", "entree"),
        (2, None, "Tarte", "abc", "dessert"),
        (3, "", "Gateau", "4", "Dessert"),
        (4, None, "x" * 36, "0", "boisson"),
        (5, None, "Sorbet", "3.5", "dessert"),
    ])
    out = {r.arrival_seq: (r.dish_id, r.price, tuple(r.reasons)) for r in ingest_records(raw, "dish", t["dish"]).collect()}
    assert out[1] == (11, Decimal("6.50"), ())
    assert out[2] == (None, None, ("bad_price",))
    assert out[3] == (None, Decimal("4.00"), ("ch04",))
    assert out[4] == (None, Decimal("0.00"), ("ch11", "width_dish_name"))
    assert out[5] == (12, Decimal("3.50"), ())


def test_order_lines_keep_keys_unique(spark):
    t = frames(spark)
    raw = _raw(spark, ["order_id", "dish_id", "quantity"], [
        (1, "1", "3", "2"),  # stored key: order 1 holds dish 3
        (2, "1", "2", "0"),  # quantity must be positive
        (3, "1", "2", "1"),  # first valid arrival of (1, 2)
        (4, "1", "2", "5"),  # later arrival of the same key
        (5, "1", "99", "1"),  # unknown dish
        (6, None, "4", "1"),
        (7, "2", "x", "1"),
    ])
    parents = {"meal_order": t["meal_order"], "dish": t["dish"]}
    out = {r.arrival_seq: (r.accepted, tuple(r.reasons)) for r in
           ingest_records(raw, "order_line", t["order_line"], parents).collect()}
    assert out == {
        1: (False, ("key_exists",)),
        2: (False, ("ch05",)),
        3: (True, ()),
        4: (False, ("duplicate_key",)),
        5: (False, ("fk_dish_id",)),
        6: (False, ("null_key",)),
        7: (False, ("bad_dish_id", "null_key")),
    }


def test_service_default_and_assignment_start(spark):
    t = frames(spark)
    service = parse_records(_raw(spark, ["employee_id", "order_id"], [(1, "2", "1")]), "order_service").collect()[0]
    assert service.tip == Decimal("0.00")
    raw = _raw(spark, ["reservation_id", "table_id", "started_at", "ended_at"], [
        (1, "6", "5", "01-01-2020 10:00", "25-12-2024 13:00"),
        (2, "6", "8", None, "25-12-2024"),
    ])
    out = {r.arrival_seq: (r.started_at, tuple(r.reasons)) for r in ingest_records(
        raw, "table_assignment", t["table_assignment"], {"reservation": t["reservation"], "dining_table": t["dining_table"]}
    ).collect()}
    assert str(out[1][0]) == "2024-12-25 11:30:00" and out[1][1] == ()
    assert out[2][1] == ("ch07",)
