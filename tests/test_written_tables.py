"""What the quality gate, the bulk booking jobs and the views leave behind."""

from __future__ import annotations

from pyspark.sql import functions as F

from brasserie.plans import jobs
from brasserie.plans.views import publish_views
from brasserie.schema import FOREIGN_KEYS, PRIMARY_KEYS, STORED_TABLES
from brasserie.sources import Tables
from brasserie.sources.tables import table_path
from tests.restaurant import at, frame, frames, restaurant_rows


def test_gate_splits_every_table_and_closes_references(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    tables = {name: t[name] for name in STORED_TABLES}
    counts = {r.table_name: r for r in jobs.run_quality_gate(tables, scratch).collect()}
    clean = {}
    for name in STORED_TABLES:
        written = spark.read.parquet(f"{scratch}/{name}")
        assert written.drop("outcome", "reasons").exceptAll(tables[name].distinct()).isEmpty()
        assert counts[name].clean_rows + counts[name].quarantined_rows == tables[name].distinct().count()
        assert written.where("(outcome = 'clean') != (size(reasons) = 0)").isEmpty()
        clean[name] = written.where("outcome = 'clean'")
        assert clean[name].groupBy(*PRIMARY_KEYS[name]).count().where("count > 1").isEmpty()
    for child, column, parent, parent_column in FOREIGN_KEYS:
        known = clean[parent].select(F.col(parent_column).alias(column))
        assert clean[child].where(F.col(column).isNotNull()).join(known, column, "left_anti").isEmpty()


def test_gate_tells_copies_from_rows_that_share_a_key(spark, scratch):
    rows = restaurant_rows()
    rows["dining_table"] += [(1, 2), (2, None), (3, 4)]
    jobs.run_quality_gate(frames(spark, rows), scratch)
    bad = spark.read.parquet(f"{scratch}/dining_table").where("outcome = 'quarantine'").collect()
    assert sorted((r.table_id, r.seats or 0, "pk" in r.reasons) for r in bad) == [(2, 0, True), (2, 2, True), (3, 2, True), (3, 4, True)]


def test_views_compose_in_sql(spark):
    class Restaurant(dict):
        __getattr__ = dict.__getitem__

    names = publish_views(spark, Restaurant(frames(spark)))
    assert len(names) == 11
    got = spark.sql(
        "SELECT r.*, (SELECT COUNT(*) FROM sector_popularity) AS sectors FROM total_revenue r"
    ).first()
    assert float(got[0]) == 379.40
    assert got.sectors == 3


def test_update_and_delete_write_loadable_snapshots(spark, scratch):
    t = frames(spark)
    bookings = t["reservation"].union(frame(spark, "reservation", [(7, "guest-7", 0, None, "Etage"), (8, "guest-8", 2, at("05-04", "12:15"), "Etage")]))
    changed = jobs.run_update_reservations(
        bookings, F.col("sector") == "Etage", {"sector": F.lit("Terasse")}, table_path(scratch, "reservation"), f"{scratch}/rejected"
    )
    assert {r.reservation_id: r.status for r in changed.collect() if r.status != "unchanged"} == {3: "updated", 6: "updated", 7: "rejected", 8: "updated"}
    updated = Tables(spark, scratch).reservation
    assert {r.reservation_id for r in updated.where("sector = 'Terasse'").collect()} == {2, 3, 6, 8}
    assert [r.reservation_id for r in spark.read.parquet(f"{scratch}/rejected").collect()] == [7]

    judged = jobs.run_delete_reservations(
        updated, F.col("reserved_at") < F.lit("2024-05-12"), [t["table_assignment"], t["reservation_order"]],
        table_path(f"{scratch}/next", "reservation"), f"{scratch}/blocked",
    )
    assert {r.reservation_id: r.status for r in judged.collect()} == {
        1: "blocked", 2: "blocked", 3: "blocked", 4: "kept", 5: "kept", 6: "kept", 7: "kept", 8: "deleted"
    }
    assert {r.reservation_id for r in Tables(spark, f"{scratch}/next").reservation.collect()} == {1, 2, 3, 4, 5, 6, 7}
    assert {r.reservation_id for r in spark.read.parquet(f"{scratch}/blocked").collect()} == {1, 2, 3}
