"""Order totals kept current from the order-line change feed.

Every change counts once by ``change_seq``, however late it arrives, so no
watermark drops anything. Changes of unknown orders or dishes are ignored
(inner joins). Per order the stream keeps a signed sum of
quantity x current price and counts of changes and of non-NULL products, so
a single NULL can poison the total exactly as in the batch rule. State holds
one row per seen ``change_seq`` and one per order; for large feeds run the
session with the RocksDB state store provider.

A micro-batch publishes the sums of the orders it touched and reads no stored
order. Stored totals join them once, when the current totals are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.functions import money_product
from brasserie.schema import LINE_CHANGE
from brasserie.streaming.feeds import publish_latest, read_feed, read_latest, run_to_end

MONEY_TOTAL = "decimal(38,2)"


def order_changes(changes: DataFrame, dish: DataFrame) -> DataFrame:
    """Streaming aggregate per order: signed change sum and NULL bookkeeping."""
    prices = dish.select("dish_id", "price").dropDuplicates(["dish_id"])
    counted = changes.dropDuplicates(["change_seq"]).join(prices, "dish_id")
    product = money_product(F.col("price"), F.col("sign") * F.col("quantity"))
    return counted.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(product).alias("priced_changes"),
        F.sum(product).alias("change_sum"),
    )


def current_totals(changed: DataFrame, meal_order: DataFrame) -> DataFrame:
    """Totals of the changed orders: what is stored now plus all changes so far. Unknown orders are left out."""
    stored = meal_order.select("order_id", "total").join(changed.select("order_id"), "order_id", "left_semi").dropDuplicates(["order_id"])
    complete = F.col("changes") == F.col("priced_changes")
    total = F.when(complete, F.col("total") + F.col("change_sum")).cast(MONEY_TOTAL)
    return changed.join(stored, "order_id").select("order_id", total.alias("total"))


def run_order_totals_stream(
    spark: SparkSession,
    feed_path: str,
    meal_order: DataFrame,
    dish: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    merge_every: int = 50,
) -> DataFrame:
    """Run the stream over the feed available now and return the current totals.

    Change sums are published to ``{out_dir}/order_changes`` after each
    micro-batch, and old ones merged every ``merge_every`` micro-batches; the
    checkpoint lives in ``{out_dir}/checkpoint``, so calling this again with
    the same ``out_dir`` resumes and counts no change twice.
    """
    changes = order_changes(read_feed(spark, feed_path, LINE_CHANGE, max_files_per_trigger), dish)
    table, keys = f"{out_dir}/order_changes", ["order_id"]
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: publish_latest(df, table, keys, batch_id, merge_every)
    )
    run_to_end(writer, f"{out_dir}/checkpoint")
    return current_totals(read_latest(spark, table, changes.schema, keys, merge_every), meal_order)


ORDER_TOTALS_STREAM_SQL = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM line_change),
o AS (SELECT DISTINCT order_id, total FROM meal_order),
j AS (
  SELECT o.order_id, o.total, c.sign * c.quantity * d.price AS p
  FROM c JOIN o ON c.order_id = o.order_id JOIN dish d ON c.dish_id = d.dish_id)
SELECT order_id,
       CAST(CASE WHEN COUNT(*) = COUNT(p) THEN MIN(total) + SUM(p) END AS DECIMAL(38,2)) AS total
FROM j GROUP BY order_id
"""
