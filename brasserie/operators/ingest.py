"""Intake of raw text records for any of the stored tables.

Records arrive as text, one column per declared column plus ``arrival_seq``
(their arrival order). The intake parses each value by its declared type,
fills the declared defaults of omitted columns, applies the table's check
rules, text widths and references, then either numbers the accepted rows
after the current maximum id (tables whose ids are assigned on insert) or
enforces key uniqueness (link tables: a stored row wins, then the earliest
valid arrival). Every record comes back once, accepted or with its sorted
reasons, so nothing is lost between the store and the quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasserie.functions import blank_to_null, parse_booking_time
from brasserie.functions.parsing import strip_blanks
from brasserie.operators.bookings import DEFAULTS, sorted_reasons
from brasserie.operators.ids import assign_ids
from brasserie.operators.quality import CHECKS
from brasserie.operators.seating import booking_times
from brasserie.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TEXT_WIDTHS

# Tables whose single-column id is assigned on insert as max + 1.
ASSIGNED_IDS = ("reservation", "dining_table", "meal_order", "dish", "employee")

_WHOLE = r"\A[+-]?[0-9]+\z"
_MONEY = r"\A[+-]?[0-9]+([.][0-9]{1,2})?\z"
_DAY = r"\A([0-9]{2})-([0-9]{2})-([0-9]{4})\z"


def parse_value(text: Column, dtype: T.DataType) -> Column:
    """Typed value of one text field; NULL when missing or unreadable."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        stripped = strip_blanks(text)
        return F.when(stripped.rlike(_WHOLE), stripped.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        stripped = strip_blanks(text)
        return F.when(stripped.rlike(_MONEY), stripped.try_cast(dtype))
    if isinstance(dtype, T.TimestampNTZType):

        def part(i: int) -> Column:
            return F.regexp_extract(text, _DAY, i).try_cast("int")

        day_only = F.when(
            text.rlike(_DAY), F.try_make_timestamp_ntz(part(3), part(2), part(1), F.lit(0), F.lit(0), F.lit(0))
        )
        return F.coalesce(parse_booking_time(text), day_only)
    return text


def parse_records(raw: DataFrame, table: str) -> DataFrame:
    """Typed columns of ``table`` plus ``_unreadable``: the columns whose text did not parse.

    Empty text is missing. A column the records omit entirely takes its
    declared default, or NULL.
    """
    defaults = DEFAULTS.get(table, {})
    typed, unreadable = [], []
    for field in SCHEMAS[table].fields:
        if field.name in raw.columns:
            text = blank_to_null(F.col(field.name).cast("string"))
            value = parse_value(text, field.dataType)
            unreadable.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"bad_{field.name}")))
        elif field.name in defaults:
            value = F.lit(defaults[field.name])
        else:
            value = F.lit(None)
        typed.append(value.cast(field.dataType).alias(field.name))
    flags = F.array(*unreadable) if unreadable else F.array().cast("array<string>")
    return raw.select("arrival_seq", *typed, F.filter(flags, lambda x: x.isNotNull()).alias("_unreadable"))


def ingest_records(
    raw: DataFrame,
    table: str,
    existing: DataFrame,
    parents: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Parse, check and key raw records for ``table``; one row per record.

    ``existing`` is the stored table (for the id base and stored keys);
    ``parents`` maps referenced table names to their stored rows. References
    to a parent that is not given are not checked. For assignments with the
    booking table given, the start is taken from the booking's time.
    Returns ``arrival_seq``, the table's columns, ``accepted`` and sorted
    ``reasons``.
    """
    parents = parents or {}
    columns = [f.name for f in SCHEMAS[table].fields]
    key = list(PRIMARY_KEYS[table])
    if table in ASSIGNED_IDS and key[0] in raw.columns:
        raw = raw.drop(key[0])  # a supplied id is never kept
    rows = parse_records(raw, table)
    if table == "table_assignment" and "reservation" in parents:
        times = booking_times(parents["reservation"]).where("consistent").select("reservation_id", "booked_at")
        rows = rows.join(times, "reservation_id", "left").withColumn("started_at", F.col("booked_at")).drop(
            "booked_at"
        )

    flags: list[tuple[str, Column]] = []
    for check in CHECKS:
        if check.table == table:
            flags.append((check.rule, ~check.predicate()))
    for t, column, width in TEXT_WIDTHS:
        if t == table:
            flags.append((f"width_{column}", F.length(column) > width))
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child != table or parent not in parents:
            continue
        known = parents[parent].select(F.col(parent_column).alias(f"_ref_{column}")).distinct().withColumn(
            f"_has_{column}", F.lit(True)
        )
        rows = rows.join(known, rows[column] == known[f"_ref_{column}"], "left").drop(f"_ref_{column}")
        flags.append((f"fk_{column}", F.col(column).isNotNull() & F.col(f"_has_{column}").isNull()))

    if table not in ASSIGNED_IDS:
        flags.append(("null_key", reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])))
        stored = existing.select(*key).distinct().withColumn("_stored", F.lit(True))
        rows = rows.join(stored, key, "left")
        flags.append(("key_exists", F.col("_stored").isNotNull()))

    named = sorted_reasons(flags)
    judged = rows.select(
        "arrival_seq", *columns, F.array_sort(F.concat("_unreadable", named)).alias("reasons")
    )

    if table in ASSIGNED_IDS:
        accepted = assign_ids(judged.where(F.size("reasons") == 0), existing, key[0], ["arrival_seq"])
        rejected = judged.where(F.size("reasons") > 0).withColumn(key[0], F.lit(None).cast("bigint"))
        out = accepted.select("arrival_seq", *columns, "reasons").unionByName(
            rejected.select("arrival_seq", *columns, "reasons")
        )
    else:
        # Among valid arrivals with one key, the earliest wins. A grouped
        # minimum (partial per task) rather than a window, so a key repeated
        # by a large share of the batch is not sorted in one task.
        valid = judged.where(F.size("reasons") == 0)
        earliest = valid.groupBy(*key).agg(F.min("arrival_seq").alias("_first"))
        out = judged.join(earliest, key, "left").withColumn(
            "reasons",
            F.when(
                (F.size("reasons") == 0) & (F.col("arrival_seq") != F.col("_first")),
                F.array(F.lit("duplicate_key")),
            ).otherwise(F.col("reasons")),
        ).drop("_first")
    return out.withColumn("accepted", F.size("reasons") == 0).select(
        "arrival_seq", *columns, "accepted", "reasons"
    )
