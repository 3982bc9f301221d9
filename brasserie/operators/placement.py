"""Give free dining tables to bookings that have none yet.

Lunch and dinner never share a hold, so each service of each day is settled on
its own. A service is offered only as many tables as its guests could need:
its bookings take at most one table for each guest, and that many tables
without any hold are among the offered ones, or else all tables are. So a
booking left without a table found too few seats in the whole restaurant.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasserie.functions import service_hours
from brasserie.operators.ids import rank_rows
from brasserie.sources.sinks import cut_lineage

LONGEST_HOLD = 240  # minutes between the last lunch booking and the first dinner one
_OPENINGS = (11, 19)
_SERVICE_MINUTES = 240


def waiting_bookings(reservation: DataFrame, table_assignment: DataFrame) -> DataFrame:
    """(reservation_id, reserved_at, party_size, service) of bookings without an assignment.

    Rows that repeat an id must agree on the time; the largest party counts.
    Bookings outside service hours or without guests are left out.
    """
    time, rows = F.col("reserved_at"), F.count(F.lit(1))
    return (
        reservation.join(table_assignment.select("reservation_id"), "reservation_id", "left_anti")
        .groupBy("reservation_id")
        .agg(
            F.min(time).alias("reserved_at"),
            ((F.min(time) == F.max(time)) & (F.count(time) == rows)).alias("agreed"),
            F.max("party_size").alias("party_size"),
        )
        .where(F.col("agreed") & service_hours("reserved_at") & (F.col("party_size") >= 1))
        .select("reservation_id", "reserved_at", "party_size", _service(time).alias("service"))
    )


def _service(time: Column) -> Column:
    """Number of a service: two for each day since 1970."""
    return F.unix_date(F.to_date(time)) * 2 + (F.hour(time) >= _OPENINGS[1]).cast("int")


def _holds_by_service(holds: DataFrame, services: DataFrame, hold_minutes: int) -> DataFrame:
    """(service, table_id, begins, ends): stored holds cut to each service of ``services`` that they reach into."""
    last = services.agg(F.max("service")).scalar()
    horizon = F.date_add(F.date_from_unix_date(F.floor(last / 2).cast("int")), 2).cast("timestamp_ntz")
    ends = F.least(F.coalesce("ended_at", horizon), horizon)
    first_day = F.unix_date(F.to_date("started_at")) - 1  # dinner may run past midnight
    reached = F.sequence(first_day * 2, F.unix_date(F.to_date("ends")) * 2 + 1)
    day = F.date_from_unix_date(F.floor(F.col("service") / 2).cast("int"))
    opening = F.when(F.col("service") % 2 == 0, _OPENINGS[0]).otherwise(_OPENINGS[1])
    opens = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), opening, F.lit(0), F.lit(0))
    closes = F.col("opens") + F.make_dt_interval(mins=F.lit(_SERVICE_MINUTES + hold_minutes))
    return (
        holds.withColumn("ends", ends)
        .where(F.col("started_at") < F.col("ends"))
        .select("table_id", "started_at", "ends", F.explode(reached).alias("service"))
        .join(services.select("service"), "service")
        .withColumn("opens", opens)
        .withColumn("closes", closes)
        .select("service", "table_id", F.greatest("started_at", "opens").alias("begins"), F.least("ends", "closes").alias("ends"))
        .where("begins < ends")
        .distinct()
    )


def place_parties(
    times: np.ndarray, parties: np.ndarray, seats: np.ndarray, held: np.ndarray, begins: np.ndarray, ends: np.ndarray, hold: int
) -> list[list[int]]:
    """Tables (by position in ``seats``) of each party of one service; none for a party that finds too few free seats.

    Stored holds are given as ``held`` (table), ``begins`` and ``ends``.
    Parties come in order of time, so a table given away is free again once
    its last hold is over. A party takes the smallest table that fits it, or
    the largest ones until a last one fits the rest; no table is spare.
    """
    placed: list[list[int]] = [[] for _ in parties]
    free_from = np.full(len(seats), np.iinfo(np.int64).min)
    for time in np.unique(times):
        free = free_from <= time
        free[held[(begins < time + hold) & (ends > time)]] = False
        by_seats: dict[int, list[int]] = defaultdict(list)
        for table in np.flatnonzero(free).tolist():
            by_seats[int(seats[table])].append(table)
        left = int(seats[free].sum())
        for i in np.flatnonzero(times == time).tolist():
            missing = int(parties[i])
            if missing > left:
                continue
            while missing > 0:
                size = min((s for s in by_seats if s >= missing), default=None) or max(by_seats)
                table = by_seats[size].pop()
                if not by_seats[size]:
                    del by_seats[size]
                placed[i].append(table)
                missing, left = missing - size, left - size
            free_from[placed[i]] = time + hold
    return placed


def seat_bookings(
    reservation: DataFrame, table_assignment: DataFrame, dining_table: DataFrame, hold_minutes: int = 90
) -> DataFrame:
    """(reservation_id, reserved_at, party_size, table_ids) for every booking that waits for tables.

    A booking holds its tables for ``hold_minutes``. ``table_ids`` is empty
    where the free tables have too few seats together. Tables without seats
    are never used. A stored assignment without a start, or ending before it
    starts, holds nothing; one without an end holds its table on.
    """
    if not 0 < hold_minutes <= LONGEST_HOLD:
        raise ValueError(f"a hold lasts between 1 and {LONGEST_HOLD} minutes, as lunch and dinner are settled apart")
    waiting = cut_lineage(waiting_bookings(reservation, table_assignment))
    services = waiting.groupBy("service").agg(F.sum("party_size").alias("guests"))
    usable = cut_lineage(rank_rows(dining_table.where("seats >= 1").select("table_id", "seats"), ["table_id"], "nth"))
    stored = table_assignment.where("started_at IS NOT NULL").join(usable, "table_id", "left_semi")
    busy = cut_lineage(_holds_by_service(stored, services, hold_minutes))

    # Each service is offered neighbouring tables from a place of its own.
    n_tables = usable.count()
    touched = busy.groupBy("service").agg(F.count_distinct("table_id").alias("touched"))
    offered = F.least(F.lit(n_tables), F.col("guests") + F.coalesce("touched", F.lit(0)))
    place = F.pmod(F.xxhash64("service") % max(n_tables, 1) + F.col("k"), F.lit(max(n_tables, 1))) + 1
    tables = (
        services.join(touched, "service", "left")
        .select("service", F.explode(F.sequence(F.lit(1), F.when(offered > 0, offered))).alias("k"))
        .select("service", place.alias("nth"))
        .join(usable, "nth")
        .join(busy, ["service", "table_id"], "left")
        .select(F.col("service").alias("offered_to"), "table_id", "seats", "begins", "ends")
    )
    hold = hold_minutes * 60_000_000

    def settle(parties: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
        micros = lambda column: column.to_numpy("datetime64[us]").astype(np.int64)
        parties = parties.sort_values(["reserved_at", "reservation_id"])
        own = offers.drop_duplicates("table_id").sort_values("table_id")
        ids = own.table_id.to_numpy()
        holds = offers[offers.begins.notna()]
        placed = place_parties(
            micros(parties.reserved_at), parties.party_size.to_numpy(), own.seats.to_numpy(),
            np.searchsorted(ids, holds.table_id.to_numpy()), micros(holds.begins), micros(holds.ends), hold,
        )
        found = parties[["reservation_id", "reserved_at", "party_size"]]
        return found.assign(table_ids=[sorted(ids[tables].tolist()) for tables in placed])

    schema = "reservation_id long, reserved_at timestamp_ntz, party_size int, table_ids array<long>"
    # Services are many and small in bytes: a fixed number of tasks keeps them from being merged into one.
    tasks = int(waiting.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parties, offers = waiting.repartition(tasks, "service"), tables.repartition(tasks, "offered_to")
    return parties.groupBy("service").cogroup(offers.groupBy("offered_to")).applyInPandas(settle, schema)
