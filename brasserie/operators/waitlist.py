"""Who gets in when seats are short: bookings refused at first wait for seats to be released.

All parties take from one count of free seats, so a decision depends on every
one before it and time is settled in order, one stretch after another. A
stretch holds a limited number of rows: one for each booking and one for each
moment at which seats are released. Only waiting parties and the number of
free seats go on to the next, so memory does not grow with the history.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasserie.sources.sinks import cut_lineage, new_run_dir, write_snapshot

# Kinds of open rows: a booking that has not asked yet or is waiting, and the free seats at a moment.
ASKS, WAITS, FREE = "asks", "waits", "free"
ADMITTED, WAITED, EXPIRED = "admitted", "waited", "expired"
ROWS = "arrival_seq long, party_size int, received_at timestamp_ntz, reserved_at timestamp_ntz, status string, decided_at timestamp_ntz, seats long"
_END = np.iinfo(np.int64).max


class Waitlist:
    """Free seats and waiting parties. Times are whole numbers."""

    def __init__(self, free: int = 0):
        self.free = free
        self.queues: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # by party size, in order of arrival

    def add(self, seq: int, size: int, received: int, reserved: int) -> None:
        heapq.heappush(self.queues[size], (seq, received, reserved))

    def let_in(self, now: int) -> list[tuple[int, str, int]]:
        """(arrival, status, time) of everyone decided now: parties that fit, first come first served, and expired ones.

        A party passed over as too large stays so while seats only get fewer,
        so the first to arrive among those that fit is always the next one.
        """
        decided = []
        while True:
            fitting = []
            for size in [s for s in self.queues if s <= self.free]:
                queue = self.queues[size]
                while queue and queue[0][2] <= now != queue[0][1]:
                    decided.append(self._expired(heapq.heappop(queue)))
                if queue:
                    fitting.append((queue[0][0], size))
                else:
                    del self.queues[size]
            if not fitting:
                return decided
            _, size = min(fitting)
            seq, received, _ = heapq.heappop(self.queues[size])
            self.free -= size
            decided.append((seq, ADMITTED if received == now else WAITED, now))

    def expire(self, until: int) -> list[tuple[int, str, int]]:
        """Parties whose time has come before ``until``; the others stay."""
        decided = []
        for size, queue in list(self.queues.items()):
            decided += [self._expired(x) for x in queue if x[2] <= until]
            self.queues[size] = [x for x in queue if x[2] > until]
            heapq.heapify(self.queues[size])
        return decided

    @staticmethod
    def _expired(party: tuple[int, int, int]) -> tuple[int, str, int]:
        seq, received, reserved = party
        return seq, EXPIRED, max(received, reserved)


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Decide everything before the time ``until`` of the rows; later bookings and waiting parties stay open."""
    until = _END if rows.until.isna().all() else rows.until.max().value
    time = {c: rows[c].to_numpy("datetime64[ns]").astype(np.int64) for c in ("received_at", "reserved_at")}
    size = rows.party_size.fillna(0).to_numpy(np.int64)
    status, seq = rows.status.to_numpy(), rows.arrival_seq.fillna(-1).to_numpy(np.int64)

    room, freed, asking = Waitlist(), defaultdict(int), defaultdict(list)
    for at, seats in zip(time["received_at"][status == FREE], rows.seats[status == FREE]):
        freed[at] += int(seats)
    for i in np.flatnonzero(status == WAITS):
        room.add(seq[i], size[i], time["received_at"][i], time["reserved_at"][i])
    for i in np.flatnonzero(status == ASKS):
        asking[time["received_at"][i]].append(i)

    decided = []
    for now in sorted(freed.keys() | asking.keys()):
        if now >= until:
            break
        room.free += freed.pop(now, 0)
        for i in asking.pop(now, ()):
            room.add(seq[i], size[i], now, time["reserved_at"][i])
        if room.queues:
            decided += room.let_in(now)
    decided += room.expire(until)

    result = rows[rows.arrival_seq.notna()].drop(columns="until").set_index("arrival_seq", drop=False)
    waiting = [x[0] for queue in room.queues.values() for x in queue]
    result.loc[waiting, "status"] = WAITS
    if decided:
        who, what, when = zip(*decided)
        result.loc[list(who), "status"] = what
        result.loc[list(who), "decided_at"] = pd.to_datetime(np.array(when)).to_numpy()
    free = room.free + sum(freed.values())  # with seats free from ``until`` on
    left = {"received_at": [pd.Timestamp(0) if until == _END else pd.Timestamp(until)], "status": [FREE], "seats": [free]}
    return pd.concat([result, pd.DataFrame(left)]).astype({"arrival_seq": "Int64", "party_size": "Int64", "seats": "Int64"})


def settle_waitlist(
    open_rows: DataFrame, releases: DataFrame, until: str | None = None, rows_per_stretch: int = 500_000
) -> DataFrame:
    """Outcomes of the bookings of ``open_rows`` before the time ``until``, or all outcomes.

    ``open_rows`` are bookings that ask or wait, and the seats free when the
    stretch begins. ``releases`` has at and seats, none at ``until`` or later.
    A booking asks when it is received. If it fits it gets in, else it waits
    for seats until the booked time. At each moment seats are released first,
    then parties are tried in order of arrival, passing over those too large.
    A missing party size counts 0. Rows that stay open come back too, with the
    seats then free.

    Time is cut into stretches of about ``rows_per_stretch`` rows; rows of one
    moment stay together. Each stretch is stored before the next one begins.
    """
    spark = open_rows.sparkSession
    moments = releases.groupBy("at").agg(F.sum("seats").cast("long").alias("seats"))
    freed = moments.select(F.col("at").alias("received_at"), F.lit(FREE).alias("status"), "seats")
    rows = cut_lineage(open_rows.unionByName(freed, allowMissingColumns=True))
    end = F.lit(until).cast("timestamp_ntz")
    asks_later = F.coalesce((F.col("status") == ASKS) & (F.col("received_at") >= end), F.lit(False))
    due, later = rows.where(~asks_later), rows.where(asks_later)

    stretches = math.ceil(due.count() / rows_per_stretch)
    cuts = []
    if stretches > 1:
        shares = [i / stretches for i in range(1, stretches)]
        times = due.where(F.col("status") != WAITS).agg(F.percentile_approx("received_at", shares, 100 * max(stretches, 100)))
        cuts = [t.isoformat() for t in sorted(set(times.first()[0] or []))]
    folder = new_run_dir(spark, "waitlist_stretches")
    if cuts:
        starts = F.array(*[F.lit(c).cast("timestamp_ntz") for c in cuts])
        numbered = due.withColumn("stretch", F.size(F.filter(starts, lambda start: start <= F.col("received_at"))))
        numbered.repartition(len(cuts) + 1, "stretch").write.partitionBy("stretch").parquet(f"{folder}/due")
        due = spark.read.schema(f"{ROWS}, stretch int").parquet(f"{folder}/due")

    settled = spark.createDataFrame([], ROWS)
    for i, stop in enumerate([*cuts, until]):
        stretch = due.where(F.col("stretch") == i).drop("stretch") if cuts else due
        waiting = settled.where(F.col("status").isin(WAITS, FREE))
        group = waiting.unionByName(stretch).withColumn("until", F.lit(stop).cast("timestamp_ntz")).groupBy()
        write_snapshot(group.applyInPandas(_settle, ROWS), f"{folder}/settled/stretch={i}")
        settled = spark.read.schema(ROWS).parquet(f"{folder}/settled/stretch={i}")
    every = spark.read.schema(f"{ROWS}, stretch int").parquet(f"{folder}/settled")
    final = (F.col("stretch") == len(cuts)) | ~F.col("status").isin(WAITS, FREE)
    return every.where(final).drop("stretch").unionByName(later)
