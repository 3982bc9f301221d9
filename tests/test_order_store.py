"""Order tables stored by order id: same rows, and reports that leave order lines where they are."""

from __future__ import annotations

import collections
import contextlib
import io
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from brasserie.operators import sectors
from brasserie.sources import Tables
from brasserie.sources.order_store import BY_ORDER, open_by_order, store_by_order


def _steps_above(df, scanned: str) -> list[str]:
    """The plan's steps from the scan of a table up to its first join."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    lines = text.getvalue().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and scanned in line)
    steps, below = [], depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < below:
            below = depth(line)
            steps.append(line.lstrip(" :+-"))
            if "Join" in line:
                break
    return steps


def _takings(t, orders):
    return sectors.sector_revenue(t.reservation, orders["reservation_order"], orders["meal_order"], orders["order_line"], F.broadcast(t.dish))


def _rows(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_rows_are_the_same_and_lines_are_not_shuffled(spark, data_root, folder, scratch):
    if not os.path.isdir(f"{data_root}/{folder}"):
        pytest.skip(f"no {folder} tables")
    t = Tables(spark, f"{data_root}/{folder}")
    store_by_order({name: t[name] for name in BY_ORDER}, f"{scratch}/store")
    stored = open_by_order(spark, f"{scratch}/store")
    assert all(_rows(stored[name]) == _rows(t[name]) for name in BY_ORDER)
    assert _rows(_takings(t, stored)) == _rows(_takings(t, t)) != {}

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        shuffled = lambda orders: any("Exchange" in s for s in _steps_above(_takings(t, orders), "order_line"))
        assert shuffled(t) and not shuffled(stored)
        per_order = stored["order_line"].groupBy("order_id").agg(F.sum("quantity"))
        assert not any("Exchange" in s for s in _steps_above(per_order, "order_line"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_store_is_neither_overwritten_nor_opened_half_written(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    store_by_order({"meal_order": t.meal_order}, f"{scratch}/it's one", buckets=3)
    with pytest.raises(PySparkException):
        store_by_order({"meal_order": t.meal_order}, f"{scratch}/it's one", buckets=3)
    assert open_by_order(spark, f"{scratch}/it's one")["meal_order"].count() == t.meal_order.count()
    with pytest.raises(PySparkException):
        open_by_order(spark, f"{scratch}/none")
