"""Days on which a dish's sales changed level for good.

A change of recipe, price or menu shows as a lasting step in the portions
sold a day. Each dish's days are split where the levels of both sides differ
most; the split counts as a break if it stands out more than the best split
of nearly every random reordering of the same days. Reordering swaps only days
of the same weekday, so a busy Saturday is never taken for a change. Both sides
of a break are then searched in the same way.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEED = 11


def _best_split(series: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of centred values, how far the best split stands out, and where it lies."""
    n = series.shape[-1]
    before = np.arange(shortest, n - shortest + 1)
    gaps = np.abs(np.cumsum(series, axis=-1)[..., before - 1]) / np.sqrt(before * (n - before))
    return gaps.max(axis=-1), before[gaps.argmax(axis=-1)]


def level_breaks(portions: np.ndarray, shortest: int = 28, reorderings: int = 999) -> list[int]:
    """Positions at which consecutive daily portions take a new level, in order.

    A level lasts at least ``shortest`` days. At most one in ``reorderings + 1``
    series without a break gets one by chance.
    """
    # Square roots keep a single feast from outweighing months of ordinary days.
    roots = np.sqrt(np.maximum(portions, 0.0))
    rng = np.random.default_rng(_SEED)
    found, open_spans = [], [(0, len(roots))]
    while open_spans:
        start, end = open_spans.pop()
        if end - start < 2 * shortest:
            continue
        days = roots[start:end].copy()
        for weekday in range(7):
            days[weekday::7] -= days[weekday::7].mean()
        gap, at = _best_split(days, shortest)
        shuffled = np.tile(days, (reorderings, 1))
        for weekday in range(7):
            shuffled[:, weekday::7] = rng.permuted(shuffled[:, weekday::7], axis=1)
        if gap > _best_split(shuffled, shortest)[0].max() + 1e-9:
            found.append(start + int(at))
            open_spans += [(start, start + int(at)), (start + int(at), end)]
    return sorted(found)


def daily_portions(meal_order: DataFrame, order_line: DataFrame, dish: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Portions of each dish name on each day of the period that has a line of it."""
    day = F.to_date("ordered_at")
    orders = meal_order.select("order_id", day.alias("day")).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    sold = order_line.join(orders, "order_id").groupBy("dish_id", "day").agg(F.sum("quantity").alias("portions"))
    named = sold.join(dish.select("dish_id", "dish_name").where(F.col("dish_name").isNotNull()), "dish_id")
    return named.groupBy("dish_name", "day").agg(F.coalesce(F.sum("portions"), F.lit(0)).cast("double").alias("portions"))


def dish_sales_breaks(daily: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Break days of each dish name, with the mean portions a day since the previous break and until the next.

    ``daily`` has one row per dish name and day with sales
    (:func:`daily_portions`); other days count as 0. A task holds one dish at
    a time, with one number for each day of the period.
    """
    length = (last_day - first_day).days + 1

    def breaks(key: tuple, sales: pd.DataFrame) -> pd.DataFrame:
        portions = np.zeros(length)
        portions[sales["at"].to_numpy()] = sales["portions"].to_numpy()
        found = level_breaks(portions)
        levels = [part.mean() for part in np.split(portions, found)]
        return pd.DataFrame({
            "dish_name": np.full(len(found), key[0], dtype=object),
            "at": np.array(found, dtype=np.int32),
            "before": levels[:-1],
            "after": levels[1:],
        })

    placed = daily.select("dish_name", F.datediff("day", F.lit(first_day)).alias("at"), "portions")
    found = placed.groupBy("dish_name").applyInPandas(breaks, "dish_name string, at int, before double, after double")
    return found.select("dish_name", F.date_add(F.lit(first_day), F.col("at")).alias("break_day"), "before", "after")
