"""Reports that follow an order line back to the sector of its booking.

The chain is booking -> link -> order -> line -> dish. It is joined so that
order lines, the largest table, are shuffled once, by ``order_id``: bookings
meet their links on ``reservation_id`` first (both narrow), and that small
result meets orders and lines on ``order_id``. The menu is a few hundred
rows and is broadcast by the planner's size check.

An order linked to two bookings gives its lines twice, and repeated rows in
any table multiply, as in the plain inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasserie.functions import hour_text, money_product


def _order_sectors(reservation: DataFrame, reservation_order: DataFrame) -> DataFrame:
    return reservation.select("reservation_id", "sector").join(
        reservation_order.select("order_id", "reservation_id"), "reservation_id"
    )


def sector_order_lines(
    reservation: DataFrame,
    reservation_order: DataFrame,
    meal_order: DataFrame,
    order_line: DataFrame,
    dish: DataFrame,
    dish_columns: tuple[str, ...] = ("dish_name",),
) -> DataFrame:
    """Each order line with its booking's sector, through the five-table chain."""
    linked = _order_sectors(reservation, reservation_order).join(meal_order.select("order_id"), "order_id")
    lines = linked.join(order_line.select("order_id", "dish_id", "quantity"), "order_id")
    return lines.join(dish.select("dish_id", *dish_columns), "dish_id").select(
        "reservation_id", "sector", "order_id", "dish_id", *dish_columns, "quantity"
    )


SECTOR_ORDER_LINES_SQL = """
SELECT r.reservation_id, r.sector, o.order_id, l.dish_id, d.dish_name, l.quantity
FROM reservation r
JOIN reservation_order ro ON r.reservation_id = ro.reservation_id
JOIN meal_order o ON ro.order_id = o.order_id
JOIN order_line l ON o.order_id = l.order_id
JOIN dish d ON l.dish_id = d.dish_id
"""


def _sector_count(reservation: DataFrame):
    """Scalar subquery: number of distinct non-NULL sector values of all bookings."""
    return reservation.agg(F.count_distinct("sector")).scalar()


def dishes_matching_sector_count(
    reservation: DataFrame,
    reservation_order: DataFrame,
    meal_order: DataFrame,
    order_line: DataFrame,
    dish: DataFrame,
) -> DataFrame:
    """Dish names whose count of lines with a sector equals the number of sectors.

    This is the standing report's rule as written; it does not test that
    every sector is present (see :func:`dishes_in_all_sectors`).
    """
    chain = sector_order_lines(reservation, reservation_order, meal_order, order_line, dish)
    return (
        chain.groupBy("dish_name")
        .agg(F.count("sector").alias("with_sector"))
        .where(F.col("with_sector") == _sector_count(reservation))
        .select("dish_name")
    )


DISHES_MATCHING_SECTOR_COUNT_SQL = f"""
SELECT dish_name FROM ({SECTOR_ORDER_LINES_SQL}) c
GROUP BY dish_name
HAVING COUNT(sector) = (SELECT COUNT(DISTINCT sector) FROM reservation)
"""


def dishes_in_all_sectors(
    reservation: DataFrame,
    reservation_order: DataFrame,
    meal_order: DataFrame,
    order_line: DataFrame,
    dish: DataFrame,
) -> DataFrame:
    """Relational division: dish names ordered in every sector that has a booking.

    Every sector on the chain comes from a booking, so a name qualifies when
    its distinct sectors number as many as the bookings' distinct sectors.
    Distinct (name, sector) pairs are reduced map-side before the shuffle.
    """
    chain = sector_order_lines(reservation, reservation_order, meal_order, order_line, dish)
    total = _sector_count(reservation)
    return (
        chain.where(F.col("sector").isNotNull())
        .select("dish_name", "sector")
        .distinct()
        .groupBy("dish_name")
        .agg(F.count(F.lit(1)).alias("sectors"))
        .where((F.col("sectors") == total) & (total > 0))
        .select("dish_name")
    )


DISHES_IN_ALL_SECTORS_SQL = f"""
SELECT dish_name FROM ({SECTOR_ORDER_LINES_SQL}) c
WHERE sector IS NOT NULL
GROUP BY dish_name
HAVING COUNT(DISTINCT sector) = (SELECT COUNT(DISTINCT sector) FROM reservation)
   AND (SELECT COUNT(DISTINCT sector) FROM reservation) > 0
"""


def sector_dish_matrix(
    reservation: DataFrame,
    reservation_order: DataFrame,
    meal_order: DataFrame,
    order_line: DataFrame,
    dish: DataFrame,
) -> DataFrame:
    """Order lines and portions of each dish name in each booking sector."""
    chain = sector_order_lines(reservation, reservation_order, meal_order, order_line, dish)
    return chain.groupBy("sector", "dish_name").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity").cast("bigint").alias("portions"),
    )


SECTOR_DISH_MATRIX_SQL = f"""
SELECT sector, dish_name, COUNT(*)::BIGINT AS order_lines, CAST(SUM(quantity) AS BIGINT) AS portions
FROM ({SECTOR_ORDER_LINES_SQL}) c
GROUP BY 1, 2
"""


def sector_revenue(
    reservation: DataFrame,
    reservation_order: DataFrame,
    meal_order: DataFrame,
    order_line: DataFrame,
    dish: DataFrame,
) -> DataFrame:
    """Order lines and takings at current prices per booking sector."""
    chain = sector_order_lines(reservation, reservation_order, meal_order, order_line, dish, ("price",))
    return chain.groupBy("sector").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum(money_product("price", "quantity")).cast("decimal(38,2)").alias("revenue"),
    )


SECTOR_REVENUE_SQL = """
SELECT r.sector, COUNT(*)::BIGINT AS order_lines, CAST(SUM(d.price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM reservation r
JOIN reservation_order ro ON r.reservation_id = ro.reservation_id
JOIN meal_order o ON ro.order_id = o.order_id
JOIN order_line l ON o.order_id = l.order_id
JOIN dish d ON l.dish_id = d.dish_id
GROUP BY 1
"""


CUBE_DIMENSIONS = ("sector", "month", "category", "hour")


def takings_cube(
    reservation: DataFrame,
    reservation_order: DataFrame,
    meal_order: DataFrame,
    order_line: DataFrame,
    dish: DataFrame,
) -> DataFrame:
    """Order lines and takings at current prices for every combination of sector, month, category and hour.

    ``level`` names the dimensions a row is split by; the others are NULL, and
    the grand total has an empty level. Lines are read once and summed at the
    finest level, and all subtotals come from these sums.
    """
    linked = _order_sectors(reservation, reservation_order).join(meal_order.select("order_id", "ordered_at"), "order_id")
    lines = linked.join(order_line.select("order_id", "dish_id", "quantity"), "order_id")
    finest = (
        lines.join(dish.select("dish_id", "category", "price"), "dish_id")
        .groupBy("sector", F.trunc(F.to_date("ordered_at"), "month").alias("month"), "category", hour_text("ordered_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(money_product("price", "quantity")).alias("amount"))
    )
    split_by = F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS))
    return finest.cube(*CUBE_DIMENSIONS).agg(
        split_by.alias("level"),
        F.sum("lines").alias("order_lines"),
        F.sum("amount").cast("decimal(38,2)").alias("revenue"),
    ).select("level", *CUBE_DIMENSIONS, "order_lines", "revenue")


TAKINGS_CUBE_SQL = """
WITH c AS (
  SELECT r.sector, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month, d.category,
         strftime(o.ordered_at, '%H') AS hour, d.price * l.quantity AS amount
  FROM reservation r
  JOIN reservation_order ro ON r.reservation_id = ro.reservation_id
  JOIN meal_order o ON ro.order_id = o.order_id
  JOIN order_line l ON o.order_id = l.order_id
  JOIN dish d ON l.dish_id = d.dish_id)
SELECT concat_ws(',', CASE WHEN GROUPING(sector) = 0 THEN 'sector' END, CASE WHEN GROUPING(month) = 0 THEN 'month' END,
                 CASE WHEN GROUPING(category) = 0 THEN 'category' END, CASE WHEN GROUPING(hour) = 0 THEN 'hour' END) AS level,
       sector, month, category, hour, COUNT(*) AS order_lines, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
FROM c GROUP BY CUBE (sector, month, category, hour)
"""
