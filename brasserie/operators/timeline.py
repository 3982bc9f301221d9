"""Running sums along time without a single-partition window.

A running total over a whole timeline is the natural way to answer "how many
seats are taken at time t", but a window ordered over all rows runs in one
task. Here the timeline is cut into hour buckets: each bucket's rows are
summed in parallel, the small table of bucket totals (one row per key and
hour that has rows) gets its own running sum, and every row adds the total
of the buckets before its own. The result equals the plain running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_columns(time_col: str) -> list:
    # Calendar day and hour of a wall-clock time; no time zone is involved.
    return [F.to_date(time_col).alias("_day"), F.hour(time_col).alias("_hour")]


def running_sum(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    tie_col: str | list[str],
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows of the same ``keys`` ordered
    by (``time_col``, ``tie_col``), up to and including the current row.

    ``tie_col`` may be several columns. Rows with equal time and ties are
    summed in an arbitrary but complete order; callers make the order unique
    where that matters.
    """
    ties = [tie_col] if isinstance(tie_col, str) else list(tie_col)
    bucketed = df.select("*", *_bucket_columns(time_col))
    bucket_keys = keys + ["_day", "_hour"]
    totals = bucketed.groupBy(*bucket_keys).agg(F.sum(value_col).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy("_day", "_hour").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        *bucket_keys, F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_carried")
    )
    within = (
        Window.partitionBy(*bucket_keys)
        .orderBy(time_col, *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(prefix, bucket_keys)
        .withColumn(out_col, F.col("_carried") + F.sum(value_col).over(within))
        .drop("_day", "_hour", "_carried")
    )


def latest_before(
    df: DataFrame,
    keys: list[str],
    pos_col: str,
    value_col: str,
    out_col: str,
    bucket_rows: int = 1 << 20,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among earlier rows (smaller ``pos_col``) of the same keys.

    With values that are structs led by the position, this is "the latest
    earlier row" of each key. Positions must be dense (1, 2, ... over the
    whole input, as :func:`brasserie.operators.ids.rank_rows` gives), so a
    bucket of ``bucket_rows`` positions holds at most that many rows: a key
    holding a large share of the rows is split over many buckets, and the
    carried maximum of earlier buckets comes from a table of at most one row
    per key and bucket. NULL values are ignored.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(pos_col) / F.lit(bucket_rows)))
    bucket_keys = keys + ["_bucket"]
    totals = bucketed.groupBy(*bucket_keys).agg(F.max(value_col).alias("_bucket_max"))
    earlier_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*bucket_keys, F.max("_bucket_max").over(earlier_buckets).alias("_carried"))
    earlier_rows = Window.partitionBy(*bucket_keys).orderBy(pos_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.join(prefix, bucket_keys)
        .withColumn(out_col, F.greatest(F.col("_carried"), F.max(value_col).over(earlier_rows)))
        .drop("_bucket", "_carried")
    )
