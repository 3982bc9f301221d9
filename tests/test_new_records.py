"""What the intake of master data and orders leaves in its stores, also after a rerun or a broken run."""

from __future__ import annotations

import pytest

from brasserie.plans import intake
from brasserie.schema import STORED_TABLES
from brasserie.sources import Tables
from tests.restaurant import frames, restaurant_rows


@pytest.fixture()
def tables(spark, small_dir):
    t = Tables(spark, small_dir)
    return {name: t[name] for name in STORED_TABLES}


def test_master_data_is_taken_once_and_numbered_on(spark, tables, scratch):
    first = intake.run_master_data_intake(tables, scratch).collect()
    assert sorted(intake.run_master_data_intake(tables, scratch).collect()) == sorted(first)
    stored = intake.master_records(spark, scratch, "dish")
    assert stored.count() == tables["dish"].count()
    largest = stored.agg({"dish_id": "max"}).first()[0]
    more = spark.createDataFrame([(5, "", None, "dessert"), (4, "x" * 36, 0, "Dessert"), (3, "x" * 35, 1, "")], "a int, b string, c int, d string")
    more = more.selectExpr("cast(a AS bigint) dish_id", "b dish_name", "cast(c AS decimal(18,2)) price", "d category")
    got = intake.run_master_data_intake(tables | {"dish": more}, scratch).where("table_name = 'dish'").collect()
    assert sorted((r.record_id, r.new_id, r.reasons) for r in got) == [
        (3, largest + 1, []),
        (4, None, ["category", "dish_name", "price"]),
        (5, largest + 2, []),
    ]
    assert intake.master_records(spark, scratch, "dish").where(f"dish_id = {largest + 2}").first().dish_name is None


def test_orders_keep_their_children_after_a_broken_run(spark, tables, scratch, monkeypatch):
    commit = intake.commit_batch

    def breaks_off(df, path, batch):
        if path.endswith("reservation_order"):
            raise OSError("broken off")
        commit(df, path, batch)

    monkeypatch.setattr(intake, "commit_batch", breaks_off)
    with pytest.raises(OSError, match="broken off"):
        intake.run_order_intake(tables, scratch)
    monkeypatch.undo()
    for _ in range(2):
        orders = intake.run_order_intake(tables, scratch)
    new_ids = {r.order_id: r.new_order_id for r in intake.new_orders(spark, scratch).collect()}
    assert sorted(new_ids.values()) == list(range(1, len(new_ids) + 1))
    for name, table in intake.ORDER_CHILDREN.items():
        rows = intake.order_children(spark, scratch, table)
        assert rows.count() == tables[table].distinct().count()
        kept = rows.where("size(reasons) = 0")
        assert kept.count() == orders.agg({name: "sum"}).first()[0]
        assert all(r.order_id == new_ids[r.sent_order_id] for r in kept.collect())


def test_lines_without_a_dish_or_an_order_reach_the_quarantine(spark, scratch):
    rows = restaurant_rows()
    order = rows["meal_order"][0][0]
    rows["order_line"] = [(order, 1, 2), (order, None, 1), (None, 1, 1), (None, None, 3)]
    taken = {r.order_id: r for r in intake.run_order_intake(frames(spark, rows), scratch).collect()}
    assert (taken[order].lines, taken[order].rejected) == (1, 1)
    lines = intake.order_children(spark, scratch, "order_line").where("size(reasons) > 0").collect()
    assert sorted((r.sent_order_id or 0, r.dish_id or 0, tuple(r.reasons)) for r in lines) == [
        (0, 0, ("unknown_dish_id", "unknown_order_id")), (0, 1, ("unknown_order_id",)), (order, 0, ("unknown_dish_id",))
    ]
