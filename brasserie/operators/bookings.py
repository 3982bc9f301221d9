"""Bookings: intake of raw records, bulk updates and deletes, and column
defaults.

The booking rules of the model (service hours, party size, sector, text
widths, seating capacity) are applied to whole batches. A batch result equals
taking the records one at a time, because a new booking never changes the
capacity threshold the next one is checked against.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasserie.functions import blank_to_null, parse_booking_time, parse_whole_int, service_hours
from brasserie.functions.parsing import strip_blanks
from brasserie.operators.ids import assign_ids, next_id_base
from brasserie.operators.reports import released_seats
from brasserie.schema import SCHEMAS, SECTORS
from brasserie.sources.sinks import cut_lineage

NAME_WIDTH = 20
SECTOR_WIDTH = 20

RESULT_COLUMNS = [
    "arrival_seq",
    "reservation_id",
    "guest_name",
    "party_size",
    "reserved_at",
    "sector",
    "accepted",
    "reasons",
]


def sorted_reasons(flags: list[tuple[str, Column]]) -> Column:
    """Sorted array of the reason names whose flag is true (NULL flags count as false)."""
    named = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags])
    return F.array_sort(F.filter(named, lambda x: x.isNotNull()))


def parse_booking_records(raw: DataFrame, *also: str) -> DataFrame:
    """Typed values of raw booking records, with flags for text that does not parse.

    Empty text is missing. The party size may carry outer blanks; the time
    must be written exactly as dd-MM-yyyy HH:mm. Names and sectors are kept
    as sent. A supplied booking id is dropped: ids are always assigned.
    Columns named in ``also`` come along unchanged.
    """
    size_text = blank_to_null(F.col("party_size"))
    time_text = blank_to_null(F.col("reserved_at"))
    party = parse_whole_int(size_text)
    when = parse_booking_time(time_text)
    return raw.select(
        "arrival_seq",
        blank_to_null(F.col("guest_name")).alias("guest_name"),
        party.alias("party_size"),
        when.alias("reserved_at"),
        blank_to_null(F.col("sector")).alias("sector"),
        (size_text.isNotNull() & party.isNull()).alias("bad_party_size"),
        (time_text.isNotNull() & when.isNull()).alias("bad_time"),
        *also,
    )


def booking_rule_flags(
    guest_name: Column, party_size: Column, reserved_at: Column, sector: Column
) -> list[tuple[str, Column]]:
    """The booking rules as (reason, failed) pairs; a NULL value passes every rule."""
    return [
        ("name_too_long", F.length(guest_name) > NAME_WIDTH),
        ("sector_too_long", F.length(sector) > SECTOR_WIDTH),
        ("bad_sector", ~sector.isin(*SECTORS)),
        ("outside_hours", ~service_hours(reserved_at)),
        ("party_not_positive", party_size < 1),
    ]


def intake_bookings(
    raw: DataFrame,
    reservation: DataFrame,
    table_assignment: DataFrame,
    dining_table: DataFrame,
    id_base: Column | None = None,
    threshold: Column | None = None,
) -> DataFrame:
    """Parse, validate, admit and number raw booking records.

    One row per record. Accepted records get consecutive ids after
    ``id_base`` (by default the maximum stored booking id) in ``arrival_seq``
    order; rejected records get a NULL id and their sorted reasons. Parties
    above ``threshold`` (by default the seats of finished assignments) are
    rejected.
    """
    parsed = parse_booking_records(raw)
    threshold = threshold if threshold is not None else released_seats(table_assignment, dining_table).scalar()
    p = F.col("party_size")
    flags = [
        ("bad_party_size", F.col("bad_party_size")),
        ("bad_time", F.col("bad_time")),
        *booking_rule_flags(F.col("guest_name"), p, F.col("reserved_at"), F.col("sector")),
        ("no_capacity", p > threshold),
    ]
    # Flags are plain columns first: a subquery may not sit inside the array filter.
    flagged = parsed.select(
        "arrival_seq", "guest_name", "party_size", "reserved_at", "sector",
        *[flag.alias(f"_{name}") for name, flag in flags],
    )
    judged = flagged.select(
        "arrival_seq",
        "guest_name",
        "party_size",
        "reserved_at",
        "sector",
        sorted_reasons([(name, F.col(f"_{name}")) for name, _ in flags]).alias("reasons"),
    ).withColumn("accepted", F.size("reasons") == 0)
    # Judged once: the numbering samples, sorts and counts the accepted rows,
    # and the rejected ones are read again by the caller.
    judged = cut_lineage(judged)

    base = id_base if id_base is not None else next_id_base(reservation, "reservation_id")
    accepted = assign_ids(judged.where("accepted"), reservation, "reservation_id", ["arrival_seq"], base)
    rejected = judged.where(~F.col("accepted")).withColumn("reservation_id", F.lit(None).cast("bigint"))
    return accepted.select(*RESULT_COLUMNS).unionByName(rejected.select(*RESULT_COLUMNS))


# ---------------------------------------------------------------- defaults

# Declared column defaults: an omitted tip is 0.
DEFAULTS: dict[str, dict[str, object]] = {"order_service": {"tip": 0}}


def apply_defaults(batch: DataFrame, table: str) -> DataFrame:
    """Fill the declared defaults of columns the batch omits entirely.

    A column that is present keeps its values, NULLs included: a default
    applies to an omitted column, never to an explicit NULL.
    """
    schema = SCHEMAS[table]
    defaults = DEFAULTS.get(table, {})
    columns = []
    for field in schema.fields:
        if field.name in batch.columns:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            columns.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return batch.select(*columns)


# ---------------------------------------------------------------- update / delete


def update_reservations(reservation: DataFrame, condition: Column, changes: dict[str, Column]) -> DataFrame:
    """Apply ``changes`` to the bookings matching ``condition``, re-checking the booking rules.

    A matching row whose changed values break a rule keeps its old values and
    gets status ``rejected`` with the failed rules; otherwise ``updated``.
    Other rows are ``unchanged``. Ids are never reassigned.
    """
    columns = [f.name for f in SCHEMAS["reservation"].fields]
    new = {c: changes.get(c, F.col(c)) for c in columns}
    failed = sorted_reasons(
        booking_rule_flags(new["guest_name"], new["party_size"], new["reserved_at"], new["sector"])
    )
    matched = F.coalesce(condition, F.lit(False))
    staged = reservation.withColumn("_match", matched).withColumn(
        "failed_rules", F.when(F.col("_match"), failed).otherwise(F.array().cast("array<string>"))
    )
    take = F.col("_match") & (F.size("failed_rules") == 0)
    return staged.select(
        *[F.when(take, new[c]).otherwise(F.col(c)).cast(SCHEMAS["reservation"][c].dataType).alias(c) for c in columns],
        F.when(take, F.lit("updated")).when(F.col("_match"), F.lit("rejected")).otherwise(F.lit("unchanged")).alias(
            "status"
        ),
        "failed_rules",
    )


UPDATE_RESERVATIONS_SQL = """
WITH s AS (
  SELECT *, sector = 'Terrasse' AS m,
         COALESCE(NOT (length(guest_name) > 20 OR length('Terasse') > 20
              OR NOT ('Terasse' IN ('Interieur', 'Terasse', 'Etage'))
              OR NOT (hour(reserved_at) BETWEEN 11 AND 14 OR hour(reserved_at) BETWEEN 19 AND 22)
              OR party_size < 1), TRUE) AS ok
  FROM reservation)
SELECT reservation_id, guest_name, party_size, reserved_at,
       CASE WHEN m AND ok THEN 'Terasse' ELSE sector END AS sector,
       CASE WHEN m AND ok THEN 'updated' WHEN m THEN 'rejected' ELSE 'unchanged' END AS status
FROM s
"""


def delete_reservations(
    reservation: DataFrame, condition: Column, children: list[DataFrame]
) -> DataFrame:
    """Mark bookings matching ``condition`` deleted, unless a child row refers to them.

    ``children`` are DataFrames with a ``reservation_id`` column (assignments,
    order links). Referenced bookings are ``blocked``; nothing cascades.
    Rows that do not match are ``kept``.
    """
    columns = [f.name for f in SCHEMAS["reservation"].fields]
    matched = F.coalesce(condition, F.lit(False))
    referenced = reduce(DataFrame.union, [child.select("reservation_id") for child in children]).distinct()
    status = F.when(F.col("_referenced"), F.lit("blocked")).otherwise(F.lit("deleted"))
    # Only matching bookings meet their children, once; the result is read several times.
    judged = cut_lineage(
        reservation.where(matched)
        .join(referenced.withColumn("_referenced", F.lit(True)), "reservation_id", "left")
        .select(*columns, status.alias("status"))
    )
    return reservation.where(~matched).select(*columns, F.lit("kept").alias("status")).union(judged)


DELETE_RESERVATIONS_SQL = """
WITH refs AS (
  SELECT reservation_id FROM table_assignment UNION SELECT reservation_id FROM reservation_order)
SELECT r.*,
       CASE WHEN r.reserved_at < TIMESTAMP '2023-03-01 00:00:00'
                 AND r.reservation_id IN (SELECT reservation_id FROM refs WHERE reservation_id IS NOT NULL)
            THEN 'blocked'
            WHEN r.reserved_at < TIMESTAMP '2023-03-01 00:00:00' THEN 'deleted'
            ELSE 'kept' END AS status
FROM reservation r
"""


APPLY_SERVICE_DEFAULTS_SQL = """
SELECT employee_id, order_id, CAST(0 AS DECIMAL(18,2)) AS tip FROM order_service
"""

BOOKING_INTAKE_SQL = r"""
WITH p AS (
  SELECT arrival_seq,
         NULLIF(guest_name, '') AS guest_name,
         regexp_replace(NULLIF(party_size, ''), '^\s+|\s+$', '', 'g') AS size_text,
         NULLIF(reserved_at, '') AS time_text,
         NULLIF(sector, '') AS sector
  FROM booking_intake),
q AS (
  SELECT *,
         CASE WHEN regexp_full_match(size_text, '[+-]?[0-9]+') THEN TRY_CAST(size_text AS INTEGER) END AS party_size,
         CASE WHEN regexp_full_match(time_text, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN CAST(try_strptime(time_text, '%d-%m-%Y %H:%M') AS TIMESTAMP) END AS reserved_at
  FROM p),
r AS (
  SELECT *,
         list_sort(list_filter([
           CASE WHEN size_text IS NOT NULL AND party_size IS NULL THEN 'bad_party_size' END,
           CASE WHEN time_text IS NOT NULL AND reserved_at IS NULL THEN 'bad_time' END,
           CASE WHEN length(guest_name) > 20 THEN 'name_too_long' END,
           CASE WHEN length(sector) > 20 THEN 'sector_too_long' END,
           CASE WHEN NOT (sector IN ('Interieur', 'Terasse', 'Etage')) THEN 'bad_sector' END,
           CASE WHEN NOT (hour(reserved_at) BETWEEN 11 AND 14 OR hour(reserved_at) BETWEEN 19 AND 22)
                THEN 'outside_hours' END,
           CASE WHEN party_size < 1 THEN 'party_not_positive' END,
           CASE WHEN party_size > (SELECT SUM(t.seats) FROM table_assignment a JOIN dining_table t
                                   ON a.table_id = t.table_id WHERE a.ended_at IS NOT NULL)
                THEN 'no_capacity' END], lambda x: x IS NOT NULL)) AS reasons
  FROM q)
SELECT arrival_seq,
       CASE WHEN len(reasons) = 0 THEN CAST(COALESCE((SELECT MAX(reservation_id) FROM reservation), 0)
            + ROW_NUMBER() OVER (PARTITION BY len(reasons) = 0 ORDER BY arrival_seq) AS BIGINT) END AS reservation_id,
       guest_name, party_size, reserved_at, sector, len(reasons) = 0 AS accepted, reasons
FROM r
"""
