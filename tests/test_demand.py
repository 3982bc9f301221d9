"""The demand forecast: coverage, independence of the future, and accuracy on days held back."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from brasserie.operators.demand import dish_demand_forecast
from brasserie.sources import Tables

FIRST = dt.date(2024, 12, 4)


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    rows = dish_demand_forecast(t.meal_order, t.order_line, t.dish, FIRST).collect()
    sold = {
        (r.dish_name, r.day): r.portions or 0
        for r in t.meal_order.join(t.order_line, "order_id")
        .join(t.dish, "dish_id")
        .groupBy("dish_name", F.to_date("ordered_at").alias("day"))
        .agg(F.sum("quantity").alias("portions"))
        .collect()
    }
    names = {name for name, day in sold if name is not None and day is not None and day < FIRST}
    assert {(r.dish_name, r.day) for r in rows} == {(n, FIRST + dt.timedelta(i)) for n in names for i in range(28)}
    assert len(rows) == 28 * len(names)
    error = naive = 0.0
    for r in rows:
        real = sold.get((r.dish_name, r.day), 0)
        last_week = FIRST - dt.timedelta(7 - (r.day - FIRST).days % 7)
        error += (r.forecast - real) ** 2
        naive += (sold.get((r.dish_name, last_week), 0) - real) ** 2
    assert error <= 0.7 * naive


def test_forecast_from_known_sales(spark):
    monday = dt.datetime(2024, 1, 8)
    orders = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 12)), (2, dt.datetime(2024, 1, 2, 23, 59)), (3, monday), (4, None)],
        "order_id long, ordered_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(1, 1, 14), (2, 2, 7), (2, 3, None), (3, 1, 1000), (4, 1, 1000)], "order_id long, dish_id long, quantity int"
    )
    dishes = spark.createDataFrame([(1, "soup"), (2, "soup"), (3, "stew"), (4, "cake")], "dish_id long, dish_name string")
    got = dish_demand_forecast(orders, lines, dishes, monday.date(), days=8, weeks=1)
    found = {(r.dish_name, (r.day - monday.date()).days): r.forecast for r in got.collect()}
    assert found == {("soup", i): {0: 8.5, 1: 5.0, 7: 8.5}.get(i, 1.5) for i in range(8)} | {("stew", i): 0.0 for i in range(8)}
