"""Id numbering under any layout, typed scans, and the shape of the plans."""

from __future__ import annotations

import contextlib
import io
import random

import pytest
from pyspark.sql import functions as F

from brasserie.operators import ids
from brasserie.plans import queries as q
from brasserie.plans import jobs
from brasserie.sources import Tables
from brasserie.sources.tables import SchemaMismatch, load_table
from tests.restaurant import frame


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_ids_are_consecutive_in_arrival_order(spark, partitions):
    seqs = random.Random(partitions).sample(range(10**12), 500)
    batch = spark.createDataFrame([(s, "x") for s in seqs], "arrival_seq long, note string").repartition(partitions)
    existing = frame(spark, "reservation", [(40, None, None, None, None), (7, None, None, None, None)])
    got = ids.assign_ids(batch, existing, "reservation_id", ["arrival_seq"]).collect()
    numbered = sorted((r.arrival_seq, r.reservation_id) for r in got)
    assert [i for _, i in numbered] == list(range(41, 41 + len(seqs)))


def test_typed_scan_fails_fast(spark, scratch, small_dir):
    path = f"{scratch}/reservation.parquet"
    load_table(spark, small_dir, "reservation").withColumn("party_size", F.col("party_size").cast("string")).write.parquet(
        path
    )
    with pytest.raises(SchemaMismatch, match="party_size"):
        load_table(spark, scratch, "reservation")
    missing = f"{scratch}/dish.parquet"
    spark.range(3).withColumnRenamed("id", "dish_id").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing column dish_name"):
        load_table(spark, scratch, "dish")


def test_every_part_is_checked(spark, scratch):
    path = f"{scratch}/dining_table.parquet"
    for rows, kind in (([(1, 2)], "table_id long, seats int"), ([(3,)], "table_id long")):
        spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column seats"):
        load_table(spark, scratch, "dining_table")


def test_checking_many_parts_takes_no_more_jobs_than_checking_few(spark, scratch):
    def jobs_to_load(folder, parts):
        spark.range(60).selectExpr("id AS table_id", "cast(2 AS int) AS seats").repartition(parts).write.parquet(f"{folder}/dining_table.parquet")
        spark.sparkContext.setJobGroup(folder, folder)
        assert load_table(spark, folder, "dining_table").columns == ["table_id", "seats"]
        spark.sparkContext.setJobGroup("rest", "rest")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder))

    assert jobs_to_load(f"{scratch}/many", 40) == jobs_to_load(f"{scratch}/few", 2) <= 5


def test_change_feed_starts_from_its_own_snapshot(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    jobs.run_line_changes(t.line_change, t.order_line, t.meal_order, t.dish, f"{scratch}/first")
    new = Tables(spark, f"{scratch}/first")
    again = jobs.run_line_changes(t.line_change.limit(0), new.order_line, new.meal_order, t.dish, f"{scratch}/second")
    assert again.count() == new.meal_order.dropDuplicates(["order_id"]).count() > 0


PURE = [
    "dish_popularity", "dish_revenue_all", "sector_revenue", "dishes_in_all_sectors", "admit_by_availability",
    "double_booked_tables", "order_total_drift", "primary_key_violations", "foreign_key_violations",
    "length_violations", "constraint_report", "employee_tips_all", "monthly_dish_popularity", "dish_peak_hour",
    "table_turnover", "category_order_count", "approx_category_order_count", "check_assignment_interval",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PURE)
def test_plans_stay_in_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(q, name)(spark, small_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(q.dish_popularity(spark, small_dir))
    assert "ReadSchema: struct<dish_id:bigint,quantity:int>" in plan
    turnover = _plan(q.table_turnover(spark, small_dir))
    assert "PushedFilters: [IsNotNull(started_at), GreaterThanOrEqual(started_at" in turnover
