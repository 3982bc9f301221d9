"""Order-line changes per hour, with final figures for closed hours.

An hour closes when changes ``lateness`` younger than its end have been seen.
Its figures are then published once and never change. A change that comes
later still counts: it goes to the corrections. Each micro-batch commits what
it closes and corrects together with the hours still open, which the next one
takes up; it reads no older commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasserie.schema import LINE_CHANGE
from brasserie.sources.sinks import commit_batch, read_committed
from brasserie.streaming.feeds import read_feed, run_to_end

_COUNTS = ("inserts", "deletes", "net_portions")
FLOW = T.StructType([
    T.StructField("hour", T.TimestampNTZType()),
    *(T.StructField(c, T.LongType()) for c in _COUNTS),
    T.StructField("state", T.StringType()),
])
# ``until`` is the row that says up to which hour all are closed.
CLOSED, CORRECTION, OPEN, UNTIL = "closed", "correction", "open", "until"


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("hour", *keys).agg(*(F.sum(c).cast("long").alias(c) for c in _COUNTS))


def hourly_changes(changes: DataFrame) -> DataFrame:
    """Inserted and deleted lines of each hour, and portions gained; an unknown quantity counts no portion."""
    at = F.col("changed_at")
    hour = F.date_trunc("hour", at).cast("timestamp_ntz")
    portions = F.coalesce(F.col("sign") * F.col("quantity"), F.lit(0))
    one = lambda sign: (F.col("sign") == sign).cast("long")
    return _summed(changes.where(F.col("sign").isin(1, -1)).select(hour.alias("hour"), one(1).alias("inserts"), one(-1).alias("deletes"), portions.alias("net_portions")))


def flow(spark: SparkSession, out_dir: str, *states: str) -> DataFrame:
    """Published rows of the given states: final figures (closed) or corrections of them."""
    return read_committed(spark, f"{out_dir}/hours", FLOW).where(F.col("state").isin(*states))


def run_hourly_order_flow(
    spark: SparkSession, feed_path: str, out_dir: str, lateness: dt.timedelta = dt.timedelta(hours=6), max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take every change available now, each once; return the figures of each hour, corrections and open hours included."""
    store = f"{out_dir}/hours"

    def take(batch: DataFrame, batch_id: int) -> None:
        before = read_committed(spark, store, FLOW, str(batch_id - 1)).drop("committed_at")
        newest = batch.agg(F.max("changed_at")).first()[0]
        since = before.where(F.col("state") == UNTIL).agg(F.max("hour")).first()[0]
        seen = newest and (newest - lateness).replace(minute=0, second=0, microsecond=0)
        until = max((t for t in (since, seen) if t), default=None)
        if until is None:
            return
        new = hourly_changes(batch).withColumn("late", F.lit(False) if since is None else F.col("hour") < F.lit(since))
        held = before.where(F.col("state") == OPEN).drop("state").withColumn("late", F.lit(False))
        state = F.when(F.col("late"), CORRECTION).when(F.col("hour") < F.lit(until), CLOSED).otherwise(OPEN)
        rows = _summed(new.unionByName(held), "late").withColumn("state", state).drop("late")
        mark = spark.createDataFrame([(until, None, None, None, UNTIL)], FLOW)
        commit_batch(rows.unionByName(mark), store, str(batch_id))

    changes = read_feed(spark, feed_path, LINE_CHANGE, max_files_per_trigger).dropDuplicates(["change_seq"])
    run_to_end(changes.writeStream.foreachBatch(take), f"{out_dir}/checkpoint")

    every = read_committed(spark, store, FLOW)
    last = every.agg(F.max("committed_at")).scalar()
    lasting = F.col("state").isin(CLOSED, CORRECTION) | ((F.col("state") == OPEN) & (F.col("committed_at") == last))
    return _summed(every.where(lasting))


HOURLY_ORDER_FLOW_SQL = """
SELECT CAST(date_trunc('hour', changed_at) AS TIMESTAMP) AS hour,
       COUNT(*) FILTER (sign = 1) AS inserts, COUNT(*) FILTER (sign = -1) AS deletes,
       CAST(COALESCE(SUM(sign * quantity), 0) AS BIGINT) AS net_portions
FROM (SELECT DISTINCT ON (change_seq) * FROM line_change) WHERE sign IN (1, -1) GROUP BY 1
"""
