"""Seating: assignment starts, capacity admission, real availability and
double-booked tables.

An assignment holds a table over ``[started_at, ended_at)``; a NULL end means
the table is still held. A start is taken from the booking's time, as the
assignment rule of the model requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasserie.operators.reports import released_seats
from brasserie.operators.timeline import running_sum
from brasserie.schema import NO_CAPACITY_ERROR
from brasserie.sources.sinks import cut_lineage

# ---------------------------------------------------------------- starts


def booking_times(reservation: DataFrame) -> DataFrame:
    """One row per booking id: its time, and whether all its rows agree on it.

    Rows repeating an id with another time (or one time and one NULL) make
    the booking ambiguous; its time is then unusable.
    """
    return reservation.groupBy("reservation_id").agg(
        F.min("reserved_at").alias("booked_at"),
        (
            (F.count("reserved_at") == 0)
            | ((F.count("reserved_at") == F.count(F.lit(1))) & (F.min("reserved_at") == F.max("reserved_at")))
        ).alias("consistent"),
    )


def with_booking_start(table_assignment: DataFrame, reservation: DataFrame) -> DataFrame:
    """Assignments with ``started_at`` replaced by their booking's time.

    Adds ``known`` (a booking row exists) and ``consistent`` (its rows agree);
    the new start is NULL unless both hold.
    """
    times = booking_times(reservation).withColumn("known", F.lit(True))
    joined = table_assignment.drop("started_at").join(times, "reservation_id", "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    consistent = F.coalesce(F.col("consistent"), F.lit(False))
    return joined.select(
        "reservation_id",
        "table_id",
        F.when(known & consistent, F.col("booked_at")).alias("started_at"),
        "ended_at",
        known.alias("known"),
        consistent.alias("consistent"),
    )


def check_assignment_interval(table_assignment: DataFrame, reservation: DataFrame) -> DataFrame:
    """Assignments whose start, set from the booking, is not strictly before the end."""
    started = with_booking_start(table_assignment, reservation)
    return started.where(F.col("started_at") >= F.col("ended_at")).select(
        "reservation_id", "table_id", "started_at", "ended_at"
    )


BOOKING_START_SQL = """
WITH times AS (
  SELECT reservation_id,
         CASE WHEN COUNT(reserved_at) = 0
                OR (COUNT(reserved_at) = COUNT(*) AND MIN(reserved_at) = MAX(reserved_at))
              THEN MIN(reserved_at) END AS booked_at
  FROM reservation GROUP BY reservation_id)
SELECT a.reservation_id, a.table_id, t.booked_at AS started_at, a.ended_at
FROM table_assignment a LEFT JOIN times t ON a.reservation_id = t.reservation_id
"""

CHECK_ASSIGNMENT_INTERVAL_SQL = f"""
SELECT * FROM ({BOOKING_START_SQL}) s WHERE started_at >= ended_at
"""


def _sorted_reasons(flags: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names whose flag is true."""
    return F.array_sort(F.filter(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags]), lambda x: x.isNotNull()))


def assignment_intake(
    table_assignment: DataFrame, reservation: DataFrame, dining_table: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Validate new table assignments after setting each start from its booking.

    One row per distinct input row, with ``accepted`` and the sorted
    ``reasons`` it was rejected for. A booking and table that ``stored``, the
    assignments accepted before, already pairs are a duplicate key, too.
    Overlaps between bookings of one table are not checked (see
    :func:`double_booked_tables`).
    """
    batch = table_assignment.distinct()
    started = with_booking_start(batch, reservation)
    tables = dining_table.select("table_id", F.lit(True).alias("table_known")).distinct()
    named = batch.select("reservation_id", "table_id", F.lit(1).alias("new"))
    if stored is not None:
        named = named.unionByName(stored.select("reservation_id", "table_id", F.lit(0).alias("new")))
    keys = named.groupBy("reservation_id", "table_id").agg(F.count(F.lit(1)).alias("key_rows"), F.max("new").alias("new")).where("new = 1")
    checked = started.join(tables, "table_id", "left").join(
        keys,
        (started["reservation_id"] == keys["reservation_id"]) & started["table_id"].eqNullSafe(keys["table_id"]),
        "left",
    )
    reasons = _sorted_reasons(
        [
            ("unknown_reservation", ~F.col("known")),
            ("ambiguous_reservation", F.col("known") & ~F.col("consistent")),
            ("null_table", started["table_id"].isNull()),
            ("unknown_table", started["table_id"].isNotNull() & F.col("table_known").isNull()),
            ("duplicate_key", F.col("key_rows") > 1),
            ("bad_interval", F.coalesce(F.col("started_at") >= F.col("ended_at"), F.lit(False))),
        ]
    )
    return checked.select(
        started["reservation_id"],
        started["table_id"],
        "started_at",
        "ended_at",
        (F.size(reasons) == 0).alias("accepted"),
        reasons.alias("reasons"),
    )


# ---------------------------------------------------------------- admission


def admit_reservations(
    candidates: DataFrame, table_assignment: DataFrame, dining_table: DataFrame
) -> DataFrame:
    """The capacity rule: reject a party larger than the released seats.

    The threshold is one scalar for the whole batch; a NULL threshold or a
    NULL party size admits.
    """
    threshold = released_seats(table_assignment, dining_table).scalar()
    too_big = F.coalesce(F.col("party_size") > F.col("released_seats"), F.lit(False))
    return (
        candidates.withColumn("released_seats", threshold)
        .withColumn("admitted", ~too_big)
        .withColumn("error_code", F.when(too_big, F.lit(NO_CAPACITY_ERROR)))
    )


ADMIT_RESERVATIONS_SQL = """
WITH t AS (
  SELECT CAST(SUM(d.seats) AS BIGINT) AS seats
  FROM table_assignment a JOIN dining_table d ON a.table_id = d.table_id WHERE a.ended_at IS NOT NULL)
SELECT r.*, (SELECT seats FROM t) AS released_seats,
       NOT COALESCE(r.party_size > (SELECT seats FROM t), FALSE) AS admitted,
       CASE WHEN r.party_size > (SELECT seats FROM t) THEN -20001 END AS error_code
FROM reservation r
"""


FAR_FUTURE = "9999-12-31 23:59:59"


def _holds(table_assignment: DataFrame, dining_table: DataFrame) -> DataFrame:
    """Assignments that hold a known table over a non-empty interval, with its seats."""
    a = table_assignment
    valid = (
        a["table_id"].isNotNull()
        & a["started_at"].isNotNull()
        & (a["ended_at"].isNull() | (a["ended_at"] > a["started_at"]))
    )
    seats = dining_table.select("table_id", F.coalesce("seats", F.lit(0)).cast("bigint").alias("seats"))
    return a.where(valid).select("reservation_id", "table_id", "started_at", "ended_at").join(seats, "table_id")


def _table_sweep(holds: DataFrame, probes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-table holding counts, and the seat changes of tables turning busy or free.

    Returns ``counted`` (table_id, seats, at, delta, probe, holding:
    assignments holding the table just after ``at``; probe rows carry
    ``delta`` 0) and ``transitions`` (at, delta seats, probe 0) over all
    tables: +seats where a table's count leaves zero, -seats where it returns
    to zero. A table counts once however many assignments overlap it. Both
    are stored tables, as later steps read them several times.

    ``probes`` has table_id, seats and at.
    """
    ends = [F.struct(F.col(c).alias("at"), F.lit(n).alias("delta")) for c, n in (("started_at", 1), ("ended_at", -1))]
    changes = (
        holds.select("table_id", "seats", F.inline(F.array(*ends)))
        .where(F.col("at").isNotNull())
        .groupBy("table_id", "at")
        .agg(F.max("seats").alias("seats"), F.sum("delta").cast("bigint").alias("delta"))
        .withColumn("probe", F.lit(0))
    )
    if probes is not None:
        changes = changes.unionByName(
            probes.select("table_id", "seats", "at", F.lit(0).cast("bigint").alias("delta"), F.lit(1).alias("probe"))
        )
    counted = cut_lineage(running_sum(cut_lineage(changes), ["table_id"], "at", "probe", "delta", "holding"))
    before = F.col("holding") - F.col("delta")
    transitions = (
        counted.where(F.col("probe") == 0)
        .select(
            "at",
            F.when((before == 0) & (F.col("holding") > 0), F.col("seats"))
            .when((before > 0) & (F.col("holding") == 0), -F.col("seats"))
            .otherwise(F.lit(0))
            .alias("delta"),
        )
        .where(F.col("delta") != 0)
        .groupBy("at")
        .agg(F.sum("delta").alias("delta"))
        .withColumn("probe", F.lit(0))
    )
    return counted, cut_lineage(transitions)


def busy_seats_at(transitions: DataFrame, times: DataFrame) -> DataFrame:
    """Seats of busy tables at each time of ``times`` (column ``at``)."""
    probes = times.select("at").distinct().select(
        "at", F.lit(0).cast("bigint").alias("delta"), F.lit(1).alias("probe")
    )
    return (
        running_sum(transitions.unionByName(probes), [], "at", "probe", "delta", "busy_seats")
        .where(F.col("probe") == 1)
        .select("at", "busy_seats")
    )


def total_seats(dining_table: DataFrame):
    """Scalar: seats of all tables, NULL seats counting 0."""
    return dining_table.agg(F.coalesce(F.sum(F.coalesce("seats", F.lit(0))), F.lit(0)).cast("bigint")).scalar()


def admit_by_availability(
    reservation: DataFrame, table_assignment: DataFrame, dining_table: DataFrame
) -> DataFrame:
    """Admit each booking by the seats of the tables free at its own time.

    A table is busy for a booking at time t when an assignment of another
    booking holds it at t; it counts once however many assignments overlap.
    Computed as sweeps, never as a join of bookings against intervals:

    1. Per table, a running count of holding assignments over time. Where it
       leaves or returns to zero, the table's seats become busy or free.
    2. Over all tables, a running sum of those seat changes gives the busy
       seats at each booking time.
    3. A booking's own assignments are not "another booking": tables it
       holds that nobody else holds at its time are added back.

    Both sweeps use :func:`running_sum`, so no window spans all rows.
    """
    holds = _holds(table_assignment, dining_table)
    ends = F.coalesce(F.col("ended_at"), F.lit(FAR_FUTURE).cast("timestamp_ntz"))

    # Own holds active at the booking's time, counted per table.
    booked = (
        reservation.where(F.col("reserved_at").isNotNull())
        .select("reservation_id", F.col("reserved_at").alias("t"))
        .distinct()
    )
    own = cut_lineage(
        booked.join(holds, "reservation_id")
        .where((F.col("started_at") <= F.col("t")) & (F.col("t") < ends))
        .groupBy("reservation_id", "t", "table_id", "seats")
        .agg(F.count(F.lit(1)).alias("own_count"))
    )

    # Sweep 1: holding count per table at each change and at each own-hold probe.
    probes = own.select("table_id", "seats", F.col("t").alias("at")).distinct()
    counted, transitions = _table_sweep(holds, probes)

    # Sweep 2: busy seats at every booking time.
    busy = busy_seats_at(transitions, booked.select(F.col("t").alias("at"))).withColumnRenamed("at", "reserved_at")

    # Tables held only by the booking itself are free for it.
    held_alone = counted.where(F.col("probe") == 1).select("table_id", F.col("at").alias("t"), "holding")
    add_back = (
        own.join(held_alone, ["table_id", "t"])
        .where(F.col("holding") == F.col("own_count"))
        .groupBy("reservation_id", F.col("t").alias("reserved_at"))
        .agg(F.sum("seats").alias("own_seats"))
    )

    total = total_seats(dining_table)
    free = (total - F.col("busy_seats") + F.coalesce(F.col("own_seats"), F.lit(0))).cast("bigint")
    bookings = reservation.select("reservation_id", "reserved_at", "party_size")
    timed = (
        bookings.join(busy, "reserved_at")
        .join(add_back, ["reservation_id", "reserved_at"], "left")
        .select("reservation_id", "reserved_at", "party_size", free.alias("free_seats"))
    )
    # Bookings without a time have nothing to look up, so they stay out of the joins.
    untimed = bookings.where(F.col("reserved_at").isNull()).withColumn("free_seats", F.lit(None).cast("bigint"))
    return timed.union(untimed).withColumn(
        "admitted", F.coalesce(F.col("party_size") <= F.col("free_seats"), F.lit(True))
    )


ADMIT_BY_AVAILABILITY_SQL = """
WITH holds AS (
  SELECT reservation_id, table_id, started_at, ended_at FROM table_assignment
  WHERE table_id IS NOT NULL AND started_at IS NOT NULL),
booked AS (SELECT DISTINCT reservation_id, reserved_at FROM reservation WHERE reserved_at IS NOT NULL),
busy AS (
  SELECT DISTINCT b.reservation_id, b.reserved_at, h.table_id
  FROM booked b JOIN holds h
    ON h.reservation_id <> b.reservation_id AND h.started_at <= b.reserved_at
   AND (h.ended_at IS NULL OR b.reserved_at < h.ended_at)),
busy_seats AS (
  SELECT b.reservation_id, b.reserved_at, SUM(COALESCE(t.seats, 0)) AS seats
  FROM busy b JOIN dining_table t ON b.table_id = t.table_id GROUP BY 1, 2),
total AS (SELECT COALESCE(SUM(COALESCE(seats, 0)), 0) AS seats FROM dining_table)
SELECT r.reservation_id, r.reserved_at, r.party_size,
       CASE WHEN r.reserved_at IS NOT NULL
            THEN CAST((SELECT seats FROM total) - COALESCE(bs.seats, 0) AS BIGINT) END AS free_seats,
       COALESCE(r.party_size <= CASE WHEN r.reserved_at IS NOT NULL
            THEN (SELECT seats FROM total) - COALESCE(bs.seats, 0) END, TRUE) AS admitted
FROM reservation r
LEFT JOIN busy_seats bs ON r.reservation_id = bs.reservation_id AND r.reserved_at = bs.reserved_at
"""


# Hours at which the occupancy report looks at the room: each service hour.
SERVICE_HOUR_STARTS = (11, 12, 13, 14, 19, 20, 21, 22)


def hourly_seat_occupancy(
    table_assignment: DataFrame, dining_table: DataFrame, hours: tuple[int, ...] = SERVICE_HOUR_STARTS
) -> DataFrame:
    """Seats held and free at the start of each service hour of every day with an assignment.

    Uses the stored assignment intervals as they are (an assignment without
    a start holds nothing, one without an end holds its table on). A table
    counts once however many assignments hold it. The probes are the days
    on which some assignment starts, times the given hours, and go through
    the same seat sweep as :func:`admit_by_availability`.
    """
    holds = _holds(table_assignment, dining_table)
    _, transitions = _table_sweep(holds)
    days = (
        table_assignment.where(
            F.col("table_id").isNotNull()
            & F.col("started_at").isNotNull()
            & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("started_at")))
        )
        .select(F.to_date("started_at").alias("day"))
        .distinct()
    )
    probes = days.select("day", F.explode(F.array(*[F.lit(h) for h in hours])).alias("hour")).withColumn(
        "at", F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"), F.lit(0), F.lit(0))
    )
    busy = busy_seats_at(transitions, probes)
    total = total_seats(dining_table)
    return probes.join(busy, "at").select(
        "day",
        F.col("hour").cast("int").alias("hour"),
        F.col("busy_seats").cast("bigint").alias("held_seats"),
        (total - F.col("busy_seats")).cast("bigint").alias("free_seats"),
    )


HOURLY_SEAT_OCCUPANCY_SQL = """
WITH valid AS (
  SELECT table_id, started_at, ended_at FROM table_assignment
  WHERE table_id IS NOT NULL AND started_at IS NOT NULL AND (ended_at IS NULL OR ended_at > started_at)),
probes AS (
  SELECT d.day, h.hour, d.day + h.hour * INTERVAL 1 HOUR AS at
  FROM (SELECT DISTINCT CAST(started_at AS DATE) AS day FROM valid) d,
       (VALUES (11), (12), (13), (14), (19), (20), (21), (22)) h(hour)),
busy AS (
  SELECT DISTINCT p.at, v.table_id FROM probes p
  JOIN valid v ON v.started_at <= p.at AND (v.ended_at IS NULL OR p.at < v.ended_at)),
held AS (
  SELECT b.at, SUM(COALESCE(t.seats, 0)) AS seats FROM busy b JOIN dining_table t ON b.table_id = t.table_id
  GROUP BY b.at),
total AS (SELECT COALESCE(SUM(COALESCE(seats, 0)), 0) AS seats FROM dining_table)
SELECT p.day, CAST(p.hour AS INTEGER) AS hour, CAST(COALESCE(h.seats, 0) AS BIGINT) AS held_seats,
       CAST((SELECT seats FROM total) - COALESCE(h.seats, 0) AS BIGINT) AS free_seats
FROM probes p LEFT JOIN held h ON p.at = h.at
"""


# ---------------------------------------------------------------- overlaps


def double_booked_tables(table_assignment: DataFrame) -> DataFrame:
    """Pairs of bookings holding the same table over intervals that share an instant.

    Output-sensitive, without comparing candidate pairs. Per table, the
    intervals are numbered 1, 2, ... by start (ties broken by booking and
    end). An interval at position p overlaps exactly the later-numbered
    intervals that start before it ends, which are positions p + 1 .. q,
    where q counts the table's starts strictly before its end (all of them
    when it never ends). Exploding that range and joining back on
    (table, position) yields each overlapping pair of intervals once; both
    counts are running sums over hour buckets, so a busy table never lands
    whole in one window.
    """
    a = (
        table_assignment.where(F.col("table_id").isNotNull() & F.col("started_at").isNotNull())
        .select("table_id", "reservation_id", "started_at", "ended_at")
        .distinct()
        .where(F.col("ended_at").isNull() | (F.col("ended_at") > F.col("started_at")))
    )
    # Each interval gives a start and an end; an end sorts before starts at the same instant: touching is no overlap.
    # ``other`` is the interval's other edge.
    edges = [
        F.struct(F.col(at).alias("at"), F.lit(kind).alias("kind"), F.col(other).alias("other"), F.lit(kind).cast("bigint").alias("n"))
        for at, kind, other in (("started_at", 1, "ended_at"), ("ended_at", 0, "started_at"))
    ]
    events = a.select("table_id", "reservation_id", F.inline(F.array(*edges))).where(F.col("at").isNotNull())
    ties = ["kind", "reservation_id", "other"]
    counted = cut_lineage(running_sum(cut_lineage(events), ["table_id"], "at", ties, "n", "starts_so_far"))
    positions = counted.where(F.col("kind") == 1).select(
        "table_id", "reservation_id", F.col("at").alias("started_at"), F.col("other").alias("ended_at"),
        F.col("starts_so_far").alias("pos"),
    )
    reach = counted.where(F.col("kind") == 0).select(
        "table_id", "reservation_id", F.col("other").alias("started_at"), F.col("at").alias("ended_at"),
        F.col("starts_so_far").alias("last"),
    )
    per_table = positions.groupBy("table_id").agg(F.count(F.lit(1)).alias("table_starts"))
    spans = (
        positions.join(reach, ["table_id", "reservation_id", "started_at", "ended_at"], "left")
        .join(per_table, "table_id")
        .withColumn("last", F.coalesce("last", "table_starts"))
        .where(F.col("last") > F.col("pos"))
    )
    partners = spans.select(
        "table_id",
        F.col("reservation_id").alias("earlier_id"),
        F.explode(F.sequence(F.col("pos") + 1, F.col("last"))).alias("pos"),
    )
    later = positions.select("table_id", "pos", F.col("reservation_id").alias("later_id"), "started_at")
    return (
        partners.join(later, ["table_id", "pos"])
        .where(F.col("earlier_id") != F.col("later_id"))
        .groupBy(
            "table_id",
            F.least("earlier_id", "later_id").alias("first_reservation_id"),
            F.greatest("earlier_id", "later_id").alias("second_reservation_id"),
        )
        .agg(F.min("started_at").alias("overlap_start"))
    )


DOUBLE_BOOKED_TABLES_SQL = """
WITH a AS (
  SELECT DISTINCT table_id, reservation_id, started_at, ended_at FROM table_assignment
  WHERE table_id IS NOT NULL AND started_at IS NOT NULL AND (ended_at IS NULL OR ended_at > started_at))
SELECT x.table_id, LEAST(x.reservation_id, y.reservation_id) AS first_reservation_id,
       GREATEST(x.reservation_id, y.reservation_id) AS second_reservation_id,
       MIN(GREATEST(x.started_at, y.started_at)) AS overlap_start
FROM a x JOIN a y ON x.table_id = y.table_id AND x.reservation_id <> y.reservation_id
 AND x.started_at < COALESCE(y.ended_at, TIMESTAMP '9999-12-31') AND y.started_at < COALESCE(x.ended_at, TIMESTAMP '9999-12-31')
GROUP BY 1, 2, 3
"""



ASSIGNMENT_INTAKE_SQL = """
WITH a AS (SELECT DISTINCT * FROM table_assignment),
times AS (
  SELECT reservation_id,
         COUNT(reserved_at) = 0 OR (COUNT(reserved_at) = COUNT(*) AND MIN(reserved_at) = MAX(reserved_at)) AS ok,
         MIN(reserved_at) AS booked_at
  FROM reservation GROUP BY reservation_id),
k AS (SELECT reservation_id, table_id, COUNT(*) AS n FROM a GROUP BY 1, 2),
j AS (
  SELECT a.reservation_id, a.table_id, CASE WHEN t.ok THEN t.booked_at END AS started_at, a.ended_at,
         t.reservation_id IS NULL AS unknown_r, t.reservation_id IS NOT NULL AND NOT t.ok AS ambiguous,
         a.table_id IS NULL AS null_t,
         a.table_id IS NOT NULL AND a.table_id NOT IN (SELECT table_id FROM dining_table WHERE table_id IS NOT NULL)
           AS unknown_t,
         k.n > 1 AS dup
  FROM a LEFT JOIN times t ON a.reservation_id = t.reservation_id
  LEFT JOIN k ON a.reservation_id = k.reservation_id AND a.table_id IS NOT DISTINCT FROM k.table_id),
r AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN unknown_r THEN 'unknown_reservation' END,
    CASE WHEN ambiguous THEN 'ambiguous_reservation' END,
    CASE WHEN null_t THEN 'null_table' END,
    CASE WHEN unknown_t THEN 'unknown_table' END,
    CASE WHEN dup THEN 'duplicate_key' END,
    CASE WHEN started_at >= ended_at THEN 'bad_interval' END], lambda x: x IS NOT NULL)) AS reasons
  FROM j)
SELECT reservation_id, table_id, started_at, ended_at, len(reasons) = 0 AS accepted, reasons FROM r
"""
