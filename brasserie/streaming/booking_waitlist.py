"""Waitlist for bookings refused for lack of seats, kept from the raw booking feed.

Each micro-batch settles the time up to the newest record less an allowed
lateness, and commits the outcomes together with what is still open: waiting
parties, records that came too early to be settled, and the free seats. The
next batch goes on from there, so it reads the last commit and no older one,
and a restart neither loses a waiting booking nor decides one twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasserie.operators import waitlist
from brasserie.operators.bookings import booking_rule_flags, parse_booking_records
from brasserie.schema import BOOKING_INTAKE
from brasserie.sources.sinks import commit_batch, read_committed
from brasserie.streaming.feeds import read_feed, run_to_end


def seat_releases(table_assignment: DataFrame, dining_table: DataFrame) -> DataFrame:
    """(at, seats) of every finished assignment; a table without a seat count releases none."""
    ended = table_assignment.where(F.col("ended_at").isNotNull()).select("table_id", F.col("ended_at").alias("at"))
    return ended.join(dining_table, "table_id").select("at", F.coalesce("seats", F.lit(0)).alias("seats"))


def asking_bookings(raw: DataFrame) -> DataFrame:
    """Records with a booking time that break no rule but, perhaps, the one on capacity."""
    parsed = parse_booking_records(raw, "received_at")
    flags = [F.col("bad_party_size"), *(f for _, f in booking_rule_flags(*(F.col(c) for c in ("guest_name", "party_size", "reserved_at", "sector"))))]
    broken = reduce(Column.__or__, [F.coalesce(f, F.lit(False)) for f in flags])
    valid = parsed.where(~broken & F.col("reserved_at").isNotNull())
    return valid.select("arrival_seq", "party_size", "received_at", "reserved_at", F.lit(waitlist.ASKS).alias("status"))


def run_booking_waitlist_stream(
    spark: SparkSession,
    feed_path: str,
    table_assignment: DataFrame,
    dining_table: DataFrame,
    out_dir: str,
    lateness: dt.timedelta = dt.timedelta(days=30),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take every record available now; return the outcome of each booking, as if no other were to come.

    Outcomes are final once records ``lateness`` younger have been seen. A
    record that is later still asks when it is taken.
    """
    store = f"{out_dir}/waitlist"
    schema = T.StructType.fromDDL(waitlist.ROWS)
    releases = seat_releases(table_assignment, dining_table)
    is_open = F.col("status").isin(waitlist.ASKS, waitlist.WAITS, waitlist.FREE)

    def open_rows(batch_id: int) -> DataFrame:
        return read_committed(spark, store, schema, str(batch_id)).drop("committed_at").where(is_open)

    def settled_until(rows: DataFrame) -> dt.datetime | None:
        return rows.where(F.col("status") == waitlist.FREE).agg(F.max("received_at")).first()[0]

    def take(batch: DataFrame, batch_id: int) -> None:
        before = open_rows(batch_id - 1)
        since, newest = settled_until(before), batch.agg(F.max("received_at")).first()[0]
        until = max((t for t in (since, newest and newest - lateness) if t), default=None)
        if until is None:
            return
        asked = asking_bookings(batch)
        due = releases.where(F.col("at") < F.lit(until))
        if since:
            asked = asked.withColumn("received_at", F.greatest("received_at", F.lit(since)))
            due = due.where(F.col("at") >= F.lit(since))
        rows = before.unionByName(asked, allowMissingColumns=True)
        commit_batch(waitlist.settle_waitlist(rows, due, until.isoformat()), store, str(batch_id))

    run_to_end(read_feed(spark, feed_path, BOOKING_INTAKE, max_files_per_trigger).writeStream.foreachBatch(take), f"{out_dir}/checkpoint")

    every = read_committed(spark, store, schema)
    last = every.agg(F.max("committed_at")).first()[0]
    left = every.where(is_open & (F.col("committed_at") == last)).drop("committed_at")
    since = settled_until(left)
    later = releases.where(F.col("at") >= F.lit(since)) if since else releases
    rest = waitlist.settle_waitlist(left, later).where(F.col("arrival_seq").isNotNull())
    decided = every.where(~is_open).drop("committed_at").unionByName(rest)
    return decided.select("arrival_seq", "party_size", "reserved_at", "status", "decided_at")
