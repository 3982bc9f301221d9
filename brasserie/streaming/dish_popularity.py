"""Portions sold per dish name, kept current from the order-line change feed.

The stored order lines give the base, computed once as a batch aggregate;
the stream adds signed quantities of each distinct change of a known dish.
Both sides skip NULL quantities, and a name is NULL only when every
contributing quantity is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.operators.reports import dish_popularity
from brasserie.schema import LINE_CHANGE
from brasserie.streaming.feeds import publish_latest, read_feed, read_latest, run_to_end


def dish_quantity_changes(changes: DataFrame, dish: DataFrame) -> DataFrame:
    """Streaming aggregate per dish name of signed quantities of distinct changes."""
    names = dish.select("dish_id", "dish_name").dropDuplicates(["dish_id"])
    return (
        changes.dropDuplicates(["change_seq"])
        .join(names, "dish_id")
        .groupBy("dish_name")
        .agg(F.sum(F.col("sign") * F.col("quantity")).alias("change_quantity"))
    )


def combine(base: DataFrame, changed: DataFrame) -> DataFrame:
    """Base portions plus streamed changes per name; NULL only if both sides are NULL."""
    joined = base.join(changed, base["dish_name"].eqNullSafe(changed["dish_name"]), "full_outer")
    name = F.coalesce(base["dish_name"], changed["dish_name"])
    total = F.when(
        F.col("total_quantity").isNull() & F.col("change_quantity").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("total_quantity"), F.lit(0)) + F.coalesce(F.col("change_quantity"), F.lit(0)))
    return joined.select(name.alias("dish_name"), total.cast("bigint").alias("total_quantity"))


def run_dish_popularity_stream(
    spark: SparkSession,
    feed_path: str,
    order_line: DataFrame,
    dish: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    merge_every: int = 50,
) -> DataFrame:
    """Run the stream over the feed available now; return portions per dish name.

    Every ``merge_every`` micro-batches, what they published is merged.
    """
    changes = read_feed(spark, feed_path, LINE_CHANGE, max_files_per_trigger)
    deltas = dish_quantity_changes(changes, dish)
    table, keys = f"{out_dir}/dish_changes", ["dish_name"]
    writer = deltas.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: publish_latest(df, table, keys, batch_id, merge_every)
    )
    run_to_end(writer, f"{out_dir}/checkpoint")
    changed = read_latest(spark, table, deltas.schema, keys, merge_every)
    return combine(dish_popularity(order_line, dish), changed)


STREAM_DISH_POPULARITY_SQL = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM line_change),
parts AS (
  SELECT d.dish_name, l.quantity AS q FROM order_line l JOIN dish d ON l.dish_id = d.dish_id
  UNION ALL
  SELECT d.dish_name, c.sign * c.quantity AS q FROM c JOIN dish d ON c.dish_id = d.dish_id)
SELECT dish_name, CAST(SUM(q) AS BIGINT) AS total_quantity FROM parts GROUP BY dish_name
"""
