"""Takings per booking sector, kept current from the order-line change feed.

A sector's takings are a sum over its order lines, so a change of a line only
adds to or takes from that sum. Each micro-batch works out what the lines it
names held before and hold now, and carries the difference along the chain
line -> order -> booking. It reads the changed orders' part of the tables, never
the whole of them: the first run files lines and sectors by ranges of order ids.

Changes apply in ``change_seq`` order, whenever they arrive. A line is inserted
only where none is, and a delete removes every line of its (order, dish) key,
so a key holds what the first insert after its last delete put there; without a
delete it keeps its stored lines, if it has any. Copies of a change alter
neither, so none needs to be looked for. Changes that name an unknown order or
dish never meet a booking or a price, and count nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasserie.functions import money_product
from brasserie.schema import LINE_CHANGE
from brasserie.sources.sinks import commit_batch, last_batch, read_committed
from brasserie.streaming.feeds import read_feed, run_to_end

_KEY = ("order_id", "dish_id")
_AMOUNTS = ("order_lines", "known_lines", "portions")  # known lines have a quantity


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(*f) for f in fields])


_LONG = T.LongType()
_LINES = _struct(*((c, _LONG) for c in (*_KEY, *_AMOUNTS, "span")))
_SECTORS = _struct(("order_id", _LONG), ("sector", T.StringType()), ("times", _LONG), ("span", _LONG))
_CHANGES = _struct(*((c, _LONG) for c in (*_KEY, "change_seq", "sign", "quantity", "taken_in", "span")))
_PORTIONS = _struct(("sector", T.StringType()), ("dish_id", _LONG), *((c, _LONG) for c in _AMOUNTS))
_TAKINGS = _struct(("sector", T.StringType()), ("order_lines", _LONG), ("revenue", T.DecimalType(38, 2)))
_STORED = "stored"


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(c).cast("long").alias(c) for c in _AMOUNTS))


def stored_lines(order_line: DataFrame) -> DataFrame:
    """Lines, lines with a quantity, and portions of each (order, dish) key."""
    known = F.col("quantity").isNotNull().cast("long")
    one = order_line.select(*_KEY, F.lit(1).alias("order_lines"), known.alias("known_lines"), F.coalesce("quantity", F.lit(0)).alias("portions"))
    return _summed(one, *_KEY)


def order_sectors(reservation: DataFrame, reservation_order: DataFrame, meal_order: DataFrame) -> DataFrame:
    """How many times each order's lines count for each sector."""
    booked = reservation_order.select("order_id", "reservation_id").join(reservation.select("reservation_id", "sector"), "reservation_id")
    linked = booked.groupBy("order_id", "sector").agg(F.count(F.lit(1)).alias("links"))
    orders = meal_order.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"))
    return linked.join(orders, "order_id").select("order_id", "sector", (F.col("links") * F.col("rows")).alias("times"))


def _last_deletes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_KEY).agg(F.max(F.when(F.col("sign") == -1, F.col("change_seq"))).alias("deleted_at"))


def _since_delete(changes: DataFrame) -> DataFrame:
    """The changes that can still matter: each key's last delete and the inserts after it."""
    after = F.col("deleted_at").isNull() | (F.col("change_seq") >= F.col("deleted_at"))
    return changes.join(_last_deletes(changes), [*_KEY]).where(after)


def lines_after(changes: DataFrame, stored: DataFrame, keys: DataFrame) -> DataFrame:
    """What each of ``keys`` holds once ``changes`` are applied to the stored lines."""
    inserted = F.when(F.col("sign") == 1, F.struct("change_seq", "quantity"))
    outcome = _since_delete(changes).groupBy(*_KEY).agg(
        F.max(F.col("deleted_at").isNotNull()).alias("deleted"), F.min(inserted).alias("line")
    )
    joined = keys.join(outcome, [*_KEY], "left").join(stored.select(*_KEY, *_AMOUNTS), [*_KEY], "left")
    keeps = F.col("order_lines").isNotNull() & ~F.coalesce("deleted", F.lit(False))

    def held(amount: str, inserted_amount: Column) -> Column:
        return F.when(keeps, F.col(amount)).when(F.col("line").isNotNull(), inserted_amount).otherwise(0).cast("long").alias(amount)

    quantity = F.col("line.quantity")
    return joined.select(
        *_KEY,
        held("order_lines", F.lit(1)),
        held("known_lines", quantity.isNotNull().cast("long")),
        held("portions", F.coalesce(quantity, F.lit(0))),
    )


def _by_sector(lines: DataFrame, sectors: DataFrame) -> DataFrame:
    counted = lines.join(sectors.select("order_id", "sector", "times"), "order_id")
    return _summed(counted.select("sector", "dish_id", *((F.col(c) * F.col("times")).alias(c) for c in _AMOUNTS)), "sector", "dish_id")


def takings(portions: DataFrame, dish: DataFrame) -> DataFrame:
    """Order lines and takings at current prices of each sector that has a line."""
    priced = portions.where(F.col("order_lines") > 0).join(dish.select("dish_id", "price"), "dish_id")
    known = F.when(F.col("known_lines") > 0, F.col("portions"))
    return priced.groupBy("sector").agg(
        F.sum("order_lines").alias("order_lines"), F.sum(money_product("price", known)).cast("decimal(38,2)").alias("revenue")
    )


def run_sector_revenue_stream(
    spark: SparkSession,
    feed_path: str,
    reservation: DataFrame,
    reservation_order: DataFrame,
    meal_order: DataFrame,
    order_line: DataFrame,
    dish: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    orders_per_span: int = 1_000_000,
    merge_every: int = 50,
) -> DataFrame:
    """Take every change available now and return the current takings per sector.

    Takings are published to ``{out_dir}/takings`` after each micro-batch; calling
    this again with the same ``out_dir`` resumes and applies no change twice.
    The stored tables are read by the first run only, prices by every
    micro-batch. Every ``merge_every`` micro-batches the changes that can still
    matter are written together, so no batch reads more folders than that. Both
    this number and ``orders_per_span`` must stay the same for one ``out_dir``.
    """
    lines_path, sectors_path, changes_path, portions_path, takings_path = (
        f"{out_dir}/{name}" for name in ("lines", "sectors", "changes", "portions", "takings")
    )
    span = F.floor(F.col("order_id") / orders_per_span).alias("span")

    def publish(portions: DataFrame, batch: str) -> None:
        commit_batch(portions, portions_path, batch)
        commit_batch(takings(read_committed(spark, portions_path, _PORTIONS, batch), dish), takings_path, batch)

    def take(arrived: DataFrame, batch_id: int) -> None:
        merged = batch_id - batch_id % merge_every
        quantity = F.col("quantity")
        valid = (F.col("sign") == -1) | ((F.col("sign") == 1) & (quantity.isNull() | (quantity >= 1)))
        new = arrived.where(valid).select(*_KEY, "change_seq", "sign", "quantity", F.lit(batch_id).cast("long").alias("taken_in"), span)
        if batch_id == merged and batch_id > 0:
            earlier = read_committed(spark, changes_path, _CHANGES, *map(str, range(batch_id - merge_every, batch_id)))
            new = _since_delete(earlier).select(*new.columns).unionByName(new).repartition("span")
        commit_batch(new, changes_path, str(batch_id), ("span",))

        changes = read_committed(spark, changes_path, _CHANGES, *map(str, range(merged, batch_id + 1)))
        keys = changes.where(F.col("taken_in") == batch_id).select(*_KEY, "span").distinct()
        spans = [r.span for r in keys.select("span").distinct().collect()]
        keys = keys.drop("span")

        def of_changed(rows: DataFrame, *on: str) -> DataFrame:
            return rows.where(F.col("span").isin(spans)).join(keys.select(*on).distinct(), [*on], "left_semi")

        changes = of_changed(changes, *_KEY)
        stored = of_changed(read_committed(spark, lines_path, _LINES), *_KEY)
        now = lines_after(changes, stored, keys)
        before = lines_after(changes.where(F.col("taken_in") < batch_id), stored, keys)
        gone = before.select(*_KEY, *((-F.col(c)).alias(c) for c in _AMOUNTS))
        difference = _summed(now.unionByName(gone), *_KEY)
        sectors = of_changed(read_committed(spark, sectors_path, _SECTORS), "order_id")
        last = read_committed(spark, portions_path, _PORTIONS, str(batch_id - 1) if batch_id else _STORED).drop("committed_at")
        publish(_summed(last.unionByName(_by_sector(difference, sectors)), "sector", "dish_id"), str(batch_id))

    if last_batch(spark, takings_path) is None:
        filed = lambda rows: rows.select("*", span).repartition("span")
        commit_batch(filed(stored_lines(order_line)), lines_path, _STORED, ("span",))
        commit_batch(filed(order_sectors(reservation, reservation_order, meal_order)), sectors_path, _STORED, ("span",))
        publish(_by_sector(read_committed(spark, lines_path, _LINES), read_committed(spark, sectors_path, _SECTORS)), _STORED)
    changes = read_feed(spark, feed_path, LINE_CHANGE, max_files_per_trigger)
    run_to_end(changes.writeStream.foreachBatch(take), f"{out_dir}/checkpoint")
    return read_committed(spark, takings_path, _TAKINGS, last_batch(spark, takings_path)).drop("committed_at")


SECTOR_REVENUE_STREAM_SQL = """
WITH c AS (
  SELECT DISTINCT ON (change_seq) * FROM line_change
  WHERE sign = -1 OR (sign = 1 AND (quantity IS NULL OR quantity >= 1))),
deleted AS (SELECT order_id, dish_id, MAX(change_seq) AS at FROM c WHERE sign = -1 GROUP BY 1, 2),
inserted AS (
  SELECT DISTINCT ON (c.order_id, c.dish_id) c.order_id, c.dish_id, c.quantity
  FROM c LEFT JOIN deleted d ON c.order_id = d.order_id AND c.dish_id = d.dish_id
  WHERE c.sign = 1 AND (d.at IS NULL OR c.change_seq > d.at)
  ORDER BY c.order_id, c.dish_id, c.change_seq),
kept AS (SELECT order_id, dish_id, quantity FROM order_line ANTI JOIN deleted USING (order_id, dish_id)),
line AS (SELECT * FROM kept UNION ALL SELECT * FROM inserted ANTI JOIN kept USING (order_id, dish_id))
SELECT r.sector, COUNT(*)::BIGINT AS order_lines, CAST(SUM(d.price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM reservation r
JOIN reservation_order ro ON r.reservation_id = ro.reservation_id
JOIN meal_order o ON ro.order_id = o.order_id
JOIN line l ON o.order_id = l.order_id
JOIN dish d ON l.dish_id = d.dish_id
GROUP BY 1
"""
