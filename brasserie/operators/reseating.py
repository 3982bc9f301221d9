"""Clear up double-booked tables with as few moves as possible.

Of each table's holds, the largest number that can share it stays: going by
their ends, each hold that begins after the last kept one has ended. The
others move to free tables. Holds without an end come first; they need a table
that nobody holds any more. The rest are settled by stretches of time that do
not depend on each other: two sets of stretches, shifted by half their length,
so that every hold lies within one of them.
"""

from __future__ import annotations

import bisect
import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasserie.sources.sinks import cut_lineage

_HOLD = "reservation_id long, table_id long, started_at timestamp_ntz, ended_at timestamp_ntz"
_HOLD_COLUMNS = ["reservation_id", "table_id", "started_at", "ended_at"]
_MOVED = f"{_HOLD}, need int, new_table_id long"
_DAY = 86_400


def _kept_first(holds: DataFrame) -> DataFrame:
    """Holds with ``stays``: the largest set of each table's holds that do not overlap."""

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, free_from = None, None
        for batch in batches:
            stays = []
            for of, start, end in zip(batch.table_id, batch.started_at, batch.ended_at.fillna(pd.Timestamp.max)):
                if of != table:
                    table, free_from = of, pd.Timestamp.min
                stays.append(start >= free_from)
                if stays[-1]:
                    free_from = end
            yield batch.assign(stays=stays)

    in_order = holds.repartition("table_id").sortWithinPartitions("table_id", F.asc_nulls_last("ended_at"), "started_at", "reservation_id")
    return in_order.mapInPandas(judged, f"{_HOLD}, need int, stays boolean")


def _place_endless(rows: pd.DataFrame) -> pd.DataFrame:
    """Give each hold without an end the smallest table that is free for good when it begins."""
    tables = rows[rows.reservation_id.isna()].sort_values("free_from", na_position="first")
    waiting = [(pd.Timestamp.min if pd.isna(f) else f, n, int(t)) for f, n, t in zip(tables.free_from, tables.need, tables.table_id)]
    moves = rows[rows.reservation_id.notna()].sort_values(["started_at", "reservation_id"])
    free, sizes, chosen, next_ = defaultdict(list), [], [], 0
    for start, need in zip(moves.started_at, moves.need):
        while next_ < len(waiting) and waiting[next_][0] <= start:
            _, seats, table = waiting[next_]
            if not free[seats]:
                bisect.insort(sizes, seats)
            heapq.heappush(free[seats], table)
            next_ += 1
        at = bisect.bisect_left(sizes, need)
        if at == len(sizes):
            chosen.append(None)
            continue
        chosen.append(heapq.heappop(free[sizes[at]]))
        if not free[sizes[at]]:
            sizes.pop(at)
    return moves.assign(new_table_id=pd.array(chosen, "Int64"))[[*_HOLD_COLUMNS, "need", "new_table_id"]]


def _place_in_stretch(rows: pd.DataFrame) -> pd.DataFrame:
    """Give each hold to move the smallest table that is free throughout, given the stretch's tables and holds."""
    tables = rows[rows.kind == "table"].drop_duplicates("table_id").sort_values(["need", "table_id"])
    ids, seats = tables.table_id.to_numpy(), tables.need.to_numpy()
    gone = tables.free_until.fillna(pd.Timestamp.max).to_numpy()
    row_of = pd.Series(np.arange(len(ids)), ids)
    held = rows[rows.kind == "held"]
    at, start, end = row_of[held.table_id].to_numpy(), held.started_at.to_numpy(), held.ended_at.to_numpy()
    moves = rows[rows.kind == "move"].sort_values(["started_at", "ended_at", "reservation_id", "table_id"])
    chosen = []
    for begins, ends, need in zip(moves.started_at.to_numpy(), moves.ended_at.to_numpy(), moves.need):
        free = (seats >= need) & (gone >= ends)
        free[at[(start < ends) & (end > begins)]] = False
        place = int(free.argmax()) if free.any() else None
        chosen.append(None if place is None else int(ids[place]))
        if place is not None:
            at, start, end = np.append(at, place), np.append(start, begins), np.append(end, ends)
    return moves.assign(new_table_id=pd.array(chosen, "Int64"))[[*_HOLD_COLUMNS, "need", "new_table_id"]]


def _stretches(start: Column, end: Column, length: int, shift: int) -> Column:
    """Numbers of the first and the last stretch that a hold reaches into."""
    second = lambda t: F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), t)
    return F.struct(F.floor((second(start) + shift) / length).alias("first"), F.floor((second(end) - 1 + shift) / length).alias("last"))


def _place_finite(moves: DataFrame, held: DataFrame, tables: DataFrame, length: int, shift: int) -> DataFrame:
    """Settle the moves that lie within one stretch of ``length`` seconds; ``held`` are all other holds with an end."""
    spans = lambda df: df.withColumn("span", _stretches(F.col("started_at"), F.col("ended_at"), length, shift))
    moves = spans(moves).where("span.first = span.last").select(*_HOLD_COLUMNS, "need", F.col("span.first").alias("stretch"))
    busy = spans(held).select(*_HOLD_COLUMNS, F.explode(F.sequence("span.first", "span.last")).alias("stretch"))
    busy = busy.join(moves.select("stretch").distinct(), "stretch", "left_semi")
    # One more table of each size than the stretch has holds and moves is enough to find a free one, if there is any.
    counts = busy.select("stretch").unionByName(moves.select("stretch")).groupBy("stretch").agg(F.count(F.lit(1)).alias("n"))
    offered = counts.select("stretch", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("number"))
    offered = offered.join(tables, "number").select("stretch", "table_id", "need", "free_until", F.lit("table").alias("kind"))
    used = busy.select("stretch", "table_id").distinct().join(tables, "table_id").select(*offered.columns[:-1], F.lit("table").alias("kind"))
    rows = offered.unionByName(used)
    for df, kind in ((busy, "held"), (moves, "move")):
        rows = rows.unionByName(df.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    return rows.groupBy("stretch").applyInPandas(_place_in_stretch, _MOVED)


def reseat_tables(table_assignment: DataFrame, dining_table: DataFrame) -> DataFrame:
    """Every hold of a known table with its new table: most keep theirs, and no table is held twice at a time.

    Repeated rows count once. Rows without a start or a known table, or with an
    end not after the start, hold nothing and are left out. A hold only moves
    to a table with at least as many seats (none known: 0). It gets no table,
    NULL, if all of those are held at some time while it lasts.
    """
    seats = dining_table.select("table_id", F.coalesce("seats", F.lit(0)).alias("need"))
    valid = table_assignment.select(*_HOLD_COLUMNS).where("started_at IS NOT NULL AND (ended_at IS NULL OR ended_at > started_at)")
    judged = cut_lineage(_kept_first(valid.distinct().join(seats, "table_id").select(*_HOLD_COLUMNS, "need")))
    kept, moves = judged.where("stays").select(*_HOLD_COLUMNS), judged.where("NOT stays").drop("stays")

    last_end = kept.groupBy("table_id").agg(F.max(F.coalesce("ended_at", F.lit("9999-12-31").cast("timestamp_ntz"))).alias("last"))
    never = F.col("last") >= F.lit("9999-12-31").cast("timestamp_ntz")
    free = seats.join(last_end, "table_id", "left").where(F.col("last").isNull() | ~never)
    free = free.select("table_id", "need", F.col("last").alias("free_from"))
    endless = moves.where("ended_at IS NULL").unionByName(free, allowMissingColumns=True)
    placed = cut_lineage(endless.groupBy().applyInPandas(_place_endless, _MOVED))

    new_holds = lambda df: df.where("new_table_id IS NOT NULL").select("reservation_id", F.col("new_table_id").alias("table_id"), "started_at", "ended_at")
    taken = kept.unionByName(new_holds(placed))
    for_good = taken.where("ended_at IS NULL").groupBy("table_id").agg(F.min("started_at").alias("free_until"))
    # Tables that stay free for longest are offered first.
    longest_free = Window.partitionBy("need").orderBy(F.desc_nulls_first("free_until"), "table_id")
    tables = seats.join(for_good, "table_id", "left").withColumn("number", F.row_number().over(longest_free).cast("long"))
    tables = cut_lineage(tables)

    finite, held = moves.where("ended_at IS NOT NULL"), taken.where("ended_at IS NOT NULL")
    longest = finite.agg(F.max(F.timestamp_diff("DAY", "started_at", "ended_at"))).first()[0] or 0
    half = (longest + 1) * _DAY
    first = cut_lineage(_place_finite(finite, held, tables, 2 * half, 0))
    rest = finite.join(first.select(*_HOLD_COLUMNS), _HOLD_COLUMNS, "left_anti")
    second = _place_finite(rest, held.unionByName(new_holds(first)), tables, 2 * half, half)
    moved = placed.unionByName(first).unionByName(second).drop("need")
    return kept.withColumn("new_table_id", F.col("table_id")).unionByName(moved)
