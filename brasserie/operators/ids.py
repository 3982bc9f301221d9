"""Consecutive ids for new rows, numbered after the current maximum.

New bookings, tables, orders, dishes and staff get ids max + 1, max + 2, ...
in their arrival order, without gaps, whatever the partitioning. A global
``row_number`` would move every row to one task, and
``monotonically_increasing_id`` alone leaves gaps. Instead the batch is
range-sorted across tasks, each row takes its position inside its partition,
and a small table of per-partition counts (one row per partition, so its
size is bounded by the partition count) turns positions into global ranks.

The sorted batch is written once to the shared checkpoint folder first: the
per-partition counts and the positions must come from the same physical
layout, and a recomputation after a lost executor could otherwise lay rows
out differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasserie.sources.sinks import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def next_id_base(existing: DataFrame, id_col: str) -> Column:
    """Scalar: the current maximum id of ``existing``, or 0 when it has none."""
    return F.coalesce(existing.agg(F.max(id_col)).scalar(), F.lit(0)).cast("bigint")


def rank_rows(batch: DataFrame, order_by: list[str], rank_col: str = "_rank") -> DataFrame:
    """Add ``rank_col``: 1, 2, ... in the order of ``order_by``, which must be unique."""
    positioned = cut_lineage(batch.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    counts = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        positioned.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(rank_col, (F.col("_offset") + position + 1).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )


def assign_ids(
    batch: DataFrame, existing: DataFrame, id_col: str, order_by: list[str], base: Column | None = None
) -> DataFrame:
    """Number ``batch`` into ``id_col`` after the maximum id of ``existing``.

    Any id the batch supplies is replaced. ``base`` overrides the starting
    point (for instance to continue after ids handed out earlier).
    """
    start = base if base is not None else next_id_base(existing, id_col)
    ranked = rank_rows(batch.drop(id_col) if id_col in batch.columns else batch, order_by, "_rank")
    return ranked.withColumn(id_col, (start + F.col("_rank")).cast("bigint")).drop("_rank")


ASSIGN_IDS_SQL = """
SELECT arrival_seq,
       CAST(COALESCE((SELECT MAX(reservation_id) FROM reservation), 0)
            + ROW_NUMBER() OVER (ORDER BY arrival_seq) AS BIGINT) AS reservation_id
FROM booking_intake
"""
