"""What guests order: dishes that go together, and portions to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dish_pairs(order_line: DataFrame, dish: DataFrame) -> DataFrame:
    """Pairs of dish names ordered together, with how much more often than by chance (``lift`` above 1).

    An order becomes the sorted set of its dish names, which is never longer
    than the menu. Pairs are counted within each task before they are
    shuffled. A name paired with itself counts the orders that contain it,
    so one grouping gives all the counts.
    """
    named = order_line.join(dish.where(F.col("dish_name").isNotNull()), "dish_id")
    baskets = named.groupBy("order_id").agg(F.array_sort(F.collect_set("dish_name")).alias("names"))

    def with_later(name: Column, i: Column) -> Column:
        later = F.slice("names", i + 1, F.size("names"))
        return F.transform(later, lambda other: F.struct(name.alias("first_dish"), other.alias("second_dish")))

    pairs = baskets.select(F.explode(F.flatten(F.transform("names", with_later))).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("orders")).select("pair.*", "orders")
    single = counts.where(F.col("first_dish") == F.col("second_dish"))
    first = single.select("first_dish", F.col("orders").alias("first_orders"))
    second = single.select("second_dish", F.col("orders").alias("second_orders"))
    chance = F.col("first_orders").cast("double") * F.col("second_orders")
    return (
        counts.where(F.col("first_dish") != F.col("second_dish"))
        .join(first, "first_dish")
        .join(second, "second_dish")
        .select(
            "first_dish",
            "second_dish",
            F.col("orders").alias("orders_together"),
            "first_orders",
            "second_orders",
            (F.col("orders") * baskets.agg(F.count(F.lit(1))).scalar() / chance).alias("lift"),
        )
    )


DISH_PAIRS_SQL = """
WITH basket AS (
    SELECT DISTINCT order_id, dish_name FROM order_line JOIN dish USING (dish_id) WHERE dish_name IS NOT NULL
), single AS (
    SELECT dish_name, COUNT(*) AS orders FROM basket GROUP BY dish_name
), pair AS (
    SELECT a.dish_name AS first_dish, b.dish_name AS second_dish, COUNT(*) AS orders_together
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.dish_name < b.dish_name
    GROUP BY ALL
)
SELECT first_dish, second_dish, orders_together, f.orders AS first_orders, s.orders AS second_orders,
       orders_together * (SELECT COUNT(DISTINCT order_id) FROM basket)::DOUBLE / (f.orders::DOUBLE * s.orders) AS lift
FROM pair JOIN single f ON f.dish_name = first_dish JOIN single s ON s.dish_name = second_dish
"""


def dish_demand_forecast(
    meal_order: DataFrame,
    order_line: DataFrame,
    dish: DataFrame,
    first_day: dt.date,
    days: int = 28,
    weeks: int = 12,
    weekday_weight: float = 0.5,
) -> DataFrame:
    """Portions to expect of each dish name on each of ``days`` days from ``first_day``.

    The forecast lies between the dish's mean per day and its mean on the
    same weekday, both over the last ``weeks`` weeks; ``weekday_weight`` says
    how near the latter. A single weekday has few sales, so its mean alone
    would follow chance. Days without sales count as 0; a dish not sold in
    those weeks gets 0. Nothing from ``first_day`` on is read.
    """
    start = F.lit(first_day)
    past = meal_order.where(F.col("ordered_at") < start.cast("timestamp_ntz")).select(
        "order_id", F.datediff(start, F.to_date("ordered_at")).alias("ago")
    )
    # Days with the same remainder share a weekday; 0 is that of the first day.
    recent = F.when(F.col("ago") <= 7 * weeks, F.col("quantity"))
    sold = order_line.join(past, "order_id").groupBy("dish_id", F.pmod(-F.col("ago"), F.lit(7)).alias("weekday"))
    by_name = (
        sold.agg(F.sum(recent).alias("portions"))
        .join(dish.where(F.col("dish_name").isNotNull()), "dish_id")
        .groupBy("dish_name")
        .agg(
            F.coalesce(F.sum("portions"), F.lit(0)).alias("total"),
            F.array(
                *(F.coalesce(F.sum(F.when(F.col("weekday") == i, F.col("portions"))), F.lit(0)) for i in range(7))
            ).alias("on_weekday"),
        )
    )
    ahead = by_name.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))
    daily = F.col("total") / (7 * weeks)
    same_weekday = F.get("on_weekday", F.col("ahead") % 7) / weeks
    forecast = (1 - weekday_weight) * daily + weekday_weight * same_weekday
    return ahead.select(
        "dish_name", F.date_add(start, F.col("ahead")).alias("day"), forecast.cast("double").alias("forecast")
    )
