"""Lasting changes of a dish's sales: planted ones are found, chance ones are not."""

from __future__ import annotations

import datetime as dt

import numpy as np

from brasserie.operators.sales_breaks import daily_portions, dish_sales_breaks, level_breaks

FIRST, LAST = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
DAYS = (LAST - FIRST).days + 1


def _sales(rng: np.random.Generator, mean: float = 2.5) -> np.ndarray:
    """Invented daily portions with busy weekends and a few feasts."""
    week = np.array([0.6, 0.7, 0.8, 0.9, 1.2, 1.6, 1.2])
    sales = rng.poisson(mean * week[np.arange(DAYS) % 7]).astype(float)
    sales[rng.choice(DAYS, 3, replace=False)] += 40
    return sales


def test_tripled_sales_are_found_near_their_day():
    rng = np.random.default_rng(1)
    hits = 0
    for _ in range(30):
        sales, at = _sales(rng), int(rng.integers(90, DAYS - 90))
        sales[at:] *= 3
        hits += any(abs(found - at) <= 28 for found in level_breaks(sales))
    assert hits >= 27


def test_steady_sales_have_no_break():
    rng = np.random.default_rng(2)
    assert sum(bool(level_breaks(_sales(rng))) for _ in range(40)) <= 1


def test_every_level_of_several_is_found():
    steps = np.concatenate([np.full(200, 4.0), np.full(200, 12.0), np.full(331, 1.0)])
    assert level_breaks(steps) == [200, 400]
    assert level_breaks(np.zeros(DAYS)) == level_breaks(np.full(DAYS, 3.0)) == level_breaks(np.array([])) == []


def test_breaks_of_stored_orders(spark):
    noon = dt.datetime(2023, 1, 1, 12)
    times = [(i, noon + dt.timedelta(days=i)) for i in range(DAYS)]
    orders = spark.createDataFrame(
        [*times, (DAYS, dt.datetime(2022, 12, 31)), (DAYS + 1, None)], "order_id long, ordered_at timestamp_ntz"
    )
    # Soup is sold under two ids; a line without a quantity counts nothing, and neither does one outside the period.
    lines = [(i, 1, 1) for i in range(DAYS)] + [(i, 2, 4) for i in range(300, DAYS)] + [(i, 3, 2) for i in range(DAYS)]
    lines += [(5, 1, None), (DAYS, 1, 1000), (DAYS + 1, 1, 1000), (7, 4, 1000)]
    order_line = spark.createDataFrame(lines, "order_id long, dish_id long, quantity int")
    dish = spark.createDataFrame([(1, "soup"), (2, "soup"), (3, "stew"), (4, None)], "dish_id long, dish_name string")
    daily = daily_portions(orders, order_line, dish, FIRST, LAST)
    got = [tuple(r) for r in dish_sales_breaks(daily, FIRST, LAST).collect()]
    assert got == [("soup", FIRST + dt.timedelta(days=300), 1.0, 5.0)]
    assert dish_sales_breaks(daily.limit(0), FIRST, LAST).count() == 0
