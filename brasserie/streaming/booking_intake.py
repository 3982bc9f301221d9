"""Booking intake as a stream.

Raw records arrive as files; each micro-batch judges and numbers its records
like the batch intake and commits all outcomes at once. A record counts once
by its arrival number, which the stream's state remembers. Ids continue after
the last committed batch, so one that broke off leaves no gap when it is
replayed. Ids follow arrival order across micro-batches as long as feed files
land in arrival order: the file source takes new files by modification time.
Nothing is dropped for lateness. The capacity threshold and the highest
booking id are read once, when the stream starts; a micro-batch then reads
only what it has committed itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.operators.bookings import intake_bookings
from brasserie.operators.reports import released_seats
from brasserie.plans.jobs import booking_results
from brasserie.schema import BOOKING_INTAKE
from brasserie.sources.sinks import commit_batch
from brasserie.streaming.feeds import read_feed, run_to_end


def run_booking_intake_stream(
    spark: SparkSession,
    feed_path: str,
    reservation: DataFrame,
    table_assignment: DataFrame,
    dining_table: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take every record available now into ``{out_dir}/bookings``; return all outcomes so far."""
    store = f"{out_dir}/bookings"
    raw = read_feed(spark, feed_path, BOOKING_INTAKE, max_files_per_trigger).dropDuplicates(["arrival_seq"])
    last_id = lambda rows: rows.agg(F.max("reservation_id")).first()[0] or 0
    highest = max(last_id(reservation), last_id(booking_results(spark, store)))
    seats = F.lit(released_seats(table_assignment, dining_table).first()[0]).cast("bigint")

    def take(batch: DataFrame, batch_id: int) -> None:
        nonlocal highest
        base = F.lit(highest).cast("bigint")
        commit_batch(intake_bookings(batch, reservation, table_assignment, dining_table, base, seats), store, str(batch_id))
        highest = max(highest, last_id(booking_results(spark, store, str(batch_id))))

    run_to_end(raw.writeStream.foreachBatch(take), f"{out_dir}/checkpoint")
    return booking_results(spark, store)
