"""Bucketed running aggregates against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from brasserie.operators.timeline import latest_before, running_sum


@pytest.mark.parametrize("bucket_rows", [1, 2, 5, 1000])
def test_latest_before_crosses_buckets(spark, bucket_rows):
    rng = random.Random(bucket_rows)
    rows = [(pos, rng.choice(["a", "b", "hot", "hot", "hot"]), rng.choice([None, 1, -1])) for pos in range(1, 80)]
    df = spark.createDataFrame(rows, "pos long, k string, v int").withColumn(
        "mark", F.when(F.col("v").isNotNull(), F.struct("pos", "v"))
    )
    got = {
        r.pos: (r.prev.pos if r.prev else None)
        for r in latest_before(df, ["k"], "pos", "mark", "prev", bucket_rows).collect()
    }
    want = {}
    last = {}
    for pos, k, v in rows:
        want[pos] = last.get(k)
        if v is not None:
            last[k] = pos
    assert got == want


def test_running_sum_crosses_hours_and_days(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 30, 20, 0)
    rows = [(rng.choice([1, 2]), base + dt.timedelta(minutes=17 * i), i, rng.randint(-3, 5)) for i in range(120)]
    df = spark.createDataFrame(rows, "k int, at timestamp_ntz, tie int, v long")
    got = {r.tie: r.total for r in running_sum(df, ["k"], "at", "tie", "v", "total").collect()}
    totals = {}
    want = {}
    for k, _, tie, v in sorted(rows, key=lambda r: (r[1], r[2])):
        totals[k] = totals.get(k, 0) + v
        want[tie] = totals[k]
    assert got == want
