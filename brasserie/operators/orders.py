"""Order totals: the stored running total of each order, kept in step with
its lines.

Every order stores its total so that revenue reports need not re-read the
lines. Inserting a line adds quantity x current price, deleting one subtracts
its stored quantity x current price, and one NULL quantity, price or total
makes the total NULL for good. These operators apply such changes in bulk
and audit the totals against the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasserie.functions import money_product, strict_sum
from brasserie.operators.ids import rank_rows
from brasserie.operators.timeline import latest_before
from brasserie.sources.sinks import cut_lineage

MONEY_TOTAL = "decimal(38,2)"


def _prices(dish: DataFrame) -> DataFrame:
    return dish.select("dish_id", "price").dropDuplicates(["dish_id"])


def _orders(meal_order: DataFrame) -> DataFrame:
    """One row per order id; repeated order rows are copies."""
    return meal_order.dropDuplicates(["order_id"])


def line_totals(order_line: DataFrame, dish: DataFrame) -> DataFrame:
    """Per order: the sum of quantity x current price over lines of known dishes.

    NULL when any such line has a NULL quantity or price.
    """
    return (
        order_line.join(_prices(dish), "dish_id")
        .groupBy("order_id")
        .agg(strict_sum(money_product("price", "quantity")).alias("computed_total"))
    )


def order_total_drift(meal_order: DataFrame, order_line: DataFrame, dish: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines (0 without lines)."""
    computed = line_totals(order_line, dish).withColumn("has_lines", F.lit(True))
    joined = _orders(meal_order).join(computed, "order_id", "left")
    total = F.when(F.col("has_lines"), F.col("computed_total")).otherwise(F.lit(0)).cast(MONEY_TOTAL)
    return (
        joined.select("order_id", F.col("total").alias("stored_total"), total.alias("computed_total"))
        .where(~F.col("stored_total").eqNullSafe(F.col("computed_total")))
        .withColumn("difference", (F.col("stored_total") - F.col("computed_total")).cast(MONEY_TOTAL))
    )


ORDER_TOTAL_DRIFT_SQL = """
WITH c AS (
  SELECT l.order_id,
         CASE WHEN COUNT(*) = COUNT(d.price * l.quantity) THEN SUM(d.price * l.quantity) END AS computed_total
  FROM order_line l JOIN dish d ON l.dish_id = d.dish_id GROUP BY l.order_id),
o AS (SELECT DISTINCT order_id, total FROM meal_order),
j AS (
  SELECT o.order_id, o.total AS stored_total,
         CAST(CASE WHEN c.order_id IS NULL THEN 0 ELSE c.computed_total END AS DECIMAL(38,2)) AS computed_total
  FROM o LEFT JOIN c ON o.order_id = c.order_id)
SELECT order_id, stored_total, computed_total, CAST(stored_total - computed_total AS DECIMAL(38,2)) AS difference
FROM j WHERE stored_total IS DISTINCT FROM computed_total
"""


def order_totals_add(meal_order: DataFrame, new_lines: DataFrame, dish: DataFrame) -> DataFrame:
    """Totals after inserting ``new_lines``: each adds quantity x current price.

    A line of a dish missing from the menu adds nothing (its price cannot be
    looked up); a NULL quantity or price makes its order's total NULL.
    Returns one row per order.
    """
    deltas = new_lines.join(_prices(dish), "dish_id").select(
        "order_id", money_product("price", "quantity").alias("delta")
    )
    return _apply_deltas(_orders(meal_order), deltas)


ORDER_TOTALS_ADD_SQL = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM line_change WHERE sign = 1),
p AS (SELECT c.order_id, d.price * c.quantity AS delta FROM c JOIN dish d ON c.dish_id = d.dish_id),
g AS (SELECT order_id, CASE WHEN COUNT(*) = COUNT(delta) THEN SUM(delta) END AS delta FROM p GROUP BY order_id),
o AS (SELECT DISTINCT order_id, ordered_at, total FROM meal_order)
SELECT o.order_id, o.ordered_at,
       CAST(CASE WHEN g.order_id IS NOT NULL THEN o.total + g.delta ELSE o.total END AS DECIMAL(38,2)) AS total
FROM o LEFT JOIN g ON o.order_id = g.order_id
"""


def order_totals_remove(
    meal_order: DataFrame, order_line: DataFrame, keys: DataFrame, dish: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Totals and lines after deleting the lines whose (order_id, dish_id) is in ``keys``.

    Each removed line subtracts its stored quantity x the current price. A key
    without lines changes nothing, and neither does one whose dish is missing
    from the menu: its price cannot be looked up, so its lines stay.
    """
    key_cols = ["order_id", "dish_id"]
    known = keys.select(*key_cols).distinct().join(dish.select("dish_id"), "dish_id", "left_semi")
    removed = order_line.join(known, key_cols, "left_semi")
    deltas = removed.join(_prices(dish), "dish_id").select(
        "order_id", (-money_product("price", "quantity")).alias("delta")
    )
    remaining = order_line.join(known, key_cols, "left_anti")
    return _apply_deltas(_orders(meal_order), deltas), remaining


ORDER_TOTALS_REMOVE_SQL = """
WITH k AS (SELECT DISTINCT order_id, dish_id FROM line_change WHERE sign = -1),
p AS (
  SELECT l.order_id, -(d.price * l.quantity) AS delta
  FROM order_line l JOIN k ON l.order_id = k.order_id AND l.dish_id = k.dish_id
  JOIN dish d ON l.dish_id = d.dish_id),
g AS (SELECT order_id, CASE WHEN COUNT(*) = COUNT(delta) THEN SUM(delta) END AS delta FROM p GROUP BY order_id),
o AS (SELECT DISTINCT order_id, ordered_at, total FROM meal_order)
SELECT o.order_id, o.ordered_at,
       CAST(CASE WHEN g.order_id IS NOT NULL THEN o.total + g.delta ELSE o.total END AS DECIMAL(38,2)) AS total
FROM o LEFT JOIN g ON o.order_id = g.order_id
"""


def _apply_deltas(meal_order: DataFrame, deltas: DataFrame) -> DataFrame:
    counted = deltas.groupBy("order_id").agg(strict_sum("delta").alias("_delta"), F.lit(True).alias("_touched"))
    joined = meal_order.join(counted, "order_id", "left")
    return joined.select(
        "order_id",
        "ordered_at",
        F.when(F.col("_touched"), F.col("total") + F.col("_delta")).otherwise(F.col("total")).cast(MONEY_TOTAL).alias(
            "total"
        ),
    )


# ---------------------------------------------------------------- change feed


def apply_line_changes(
    line_change: DataFrame,
    order_line: DataFrame,
    meal_order: DataFrame,
    dish: DataFrame,
    materialize: bool = False,
) -> dict[str, DataFrame]:
    """Apply a feed of order-line inserts (+1) and deletes (-1) in ``change_seq`` order.

    Changes to different (order, dish) keys never interact, so the feed is
    replayed per key with set operations rather than row by row. An insert
    applies when the key holds no line; a delete when it holds one. After
    any insert the key holds a line and after any delete it holds none,
    applied or not, so a change applies exactly when its kind differs from
    the previous eligible change of its key (or, for the first one, from
    whether the stored lines hold the key). Every change must name a dish on
    the menu, or its price cannot be looked up; inserts must also name a known
    order and a quantity of at least 1 (NULL passes).

    "Previous change of the key" is found with :func:`latest_before` over
    dense feed positions, so a key carrying a large share of the feed is
    still spread over many tasks; each key's final state is a partial
    aggregate. With ``materialize`` the replayed feed is also written once,
    so the three results below reuse it.

    Returns ``totals`` (one row per order: id, time, new total), ``lines``
    (the order lines after the feed) and ``rejected`` (changes not applied,
    with a reason).
    """
    key = ["order_id", "dish_id"]
    changes = rank_rows(line_change.dropDuplicates(["change_seq"]), ["change_seq"], "_pos")
    orders = _orders(meal_order)
    prices = _prices(dish)

    stored = order_line.groupBy(*key).agg(
        strict_sum("quantity").alias("stored_quantity"), F.lit(True).alias("stored")
    )
    known_order = orders.select("order_id", F.lit(True).alias("order_known"))
    known_dish = prices.select("dish_id", "price", F.lit(True).alias("dish_known"))
    enriched = (
        changes.join(known_order, "order_id", "left")
        .join(known_dish, "dish_id", "left")
        .join(stored, key, "left")
        .withColumn("stored", F.coalesce("stored", F.lit(False)))
    )
    is_insert = F.col("sign") == 1
    static_reason = (
        F.when(is_insert & F.col("order_known").isNull(), F.lit("unknown_order"))
        .when(F.col("dish_known").isNull(), F.lit("unknown_dish"))
        .when(is_insert & (F.col("quantity") < 1), F.lit("bad_quantity"))
        .when(~F.col("sign").isin(1, -1), F.lit("bad_sign"))
    )
    marked = enriched.withColumn("static_reason", static_reason).withColumn(
        "_eligible", F.when(F.col("static_reason").isNull(), F.struct("_pos", "sign"))
    )
    replayed = latest_before(marked, key, "_pos", "_eligible", "_previous")
    held_before = F.when(F.col("_previous").isNull(), F.col("stored")).otherwise(F.col("_previous.sign") == 1)
    replayed = replayed.withColumn(
        "applied",
        F.col("static_reason").isNull() & F.when(is_insert, ~held_before).otherwise(held_before),
    ).drop("_eligible", "_previous")
    if materialize:
        replayed = cut_lineage(replayed)

    # Applied changes alternate insert, delete, insert... per key, so the
    # lines a delete removes are those of the previous applied insert, or the
    # stored lines when nothing was applied before it.
    applied = latest_before(
        replayed.where("applied").withColumn("_step", F.struct("_pos", "quantity")),
        key,
        "_pos",
        "_step",
        "_prior",
    )
    applied = applied.withColumn(
        "removed_quantity",
        F.when(F.col("_prior").isNull(), F.col("stored_quantity")).otherwise(F.col("_prior.quantity")),
    ).withColumn(
        "delta",
        F.when(is_insert, money_product("price", "quantity")).otherwise(
            -money_product("price", "removed_quantity")
        ),
    )

    totals = _apply_deltas(orders, applied.select("order_id", "delta"))

    final_state = (
        replayed.where("applied")
        .groupBy(*key)
        .agg(F.max(F.struct("_pos", "sign", "quantity")).alias("_last"))
        .select(*key, F.col("_last.sign").alias("sign"), F.col("_last.quantity").alias("quantity"))
    )
    untouched = order_line.join(final_state.select(*key), key, "left_anti")
    inserted = final_state.where(F.col("sign") == 1).select(*key, "quantity")
    lines = untouched.unionByName(inserted)

    reason = F.coalesce(
        F.col("static_reason"), F.when(is_insert, F.lit("line_exists")).otherwise(F.lit("no_line"))
    )
    rejected = replayed.where(~F.col("applied")).select(*line_change.columns, reason.alias("reason"))
    return {"totals": totals, "lines": lines, "rejected": rejected}


def order_line_changes(
    line_change: DataFrame, order_line: DataFrame, meal_order: DataFrame, dish: DataFrame
) -> DataFrame:
    """Order totals after the change feed: one row per order with its time and new total."""
    return apply_line_changes(line_change, order_line, meal_order, dish)["totals"]
