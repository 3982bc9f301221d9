"""Jobs that write: intake, snapshots, quarantines and extracts.

Operators in :mod:`brasserie.operators` only compute. The jobs here persist
their results the way a data team runs them: new snapshots go to new paths,
intake jobs commit accepted and rejected records together to a store, and
running one again on the same input adds nothing.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasserie.operators import bookings, orders, quality, seating
from brasserie.operators.access import entitled_rows
from brasserie.operators.ids import next_id_base
from brasserie.operators.key_discovery import distinct_rows, find_keys, rows_breaking
from brasserie.operators.guests import daily_guest_summaries, guests_by_period
from brasserie.operators.placement import seat_bookings
from brasserie.operators.reseating import reseat_tables
from brasserie.schema import FOREIGN_KEYS, MEAL_ORDER, PRIMARY_KEYS, RESERVATION, STORED_TABLES, TABLE_ASSIGNMENT, TEXT_WIDTHS
from brasserie.sources.sinks import commit_batch, cut_lineage, read_committed, write_snapshot
from brasserie.sources.tables import table_path

_OUTCOME = [
    T.StructField("accepted", T.BooleanType(), True),
    T.StructField("reasons", T.ArrayType(T.StringType(), True), True),
]
BOOKING_RESULT = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType(), True),
        T.StructField("reservation_id", T.LongType(), True),
        T.StructField("guest_name", T.StringType(), True),
        T.StructField("party_size", T.IntegerType(), True),
        T.StructField("reserved_at", T.TimestampNTZType(), True),
        T.StructField("sector", T.StringType(), True),
        *_OUTCOME,
    ]
)


# ---------------------------------------------------------------- bookings


def booking_results(spark: SparkSession, store_path: str, batch: str | None = None) -> DataFrame:
    """Every record taken so far, or by one batch, accepted or rejected with its reasons."""
    return read_committed(spark, store_path, BOOKING_RESULT, batch).drop("committed_at")


def run_booking_intake(
    raw: DataFrame,
    reservation: DataFrame,
    table_assignment: DataFrame,
    dining_table: DataFrame,
    store_path: str,
) -> DataFrame:
    """Take raw booking records into the intake store at ``store_path``.

    Records already taken (by ``arrival_seq``) are skipped, and new ids
    continue after both the stored bookings and the store. Accepted and
    rejected records are committed together. Returns the outcome of every
    record of ``raw``.
    """
    spark = raw.sparkSession
    taken = booking_results(spark, store_path)
    pending = raw.join(taken.select("arrival_seq"), "arrival_seq", "left_anti")
    base = F.greatest(next_id_base(reservation, "reservation_id"), next_id_base(taken, "reservation_id"))
    result = bookings.intake_bookings(pending, reservation, table_assignment, dining_table, base)
    commit_batch(result, store_path, uuid.uuid4().hex)
    return booking_results(spark, store_path).join(raw.select("arrival_seq"), "arrival_seq", "left_semi")


def run_assignment_intake(
    new_assignments: DataFrame, reservation: DataFrame, dining_table: DataFrame, store_path: str
) -> DataFrame:
    """Validate new assignments and commit them to the store, accepted with their new starts or rejected with reasons.

    Assignments that the store already holds, told by booking, table and end,
    are skipped, so a rerun adds nothing. A booking and table paired in the
    store are not accepted again with another end. Returns the outcome of
    every row of ``new_assignments``.
    """
    spark = new_assignments.sparkSession
    schema = T.StructType([*TABLE_ASSIGNMENT.fields, *_OUTCOME])
    same = ["reservation_id", "table_id", "ended_at"]

    def matching(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        others = others.select(*(F.col(c).alias(f"_{c}") for c in same))
        return rows.join(others, [rows[c].eqNullSafe(others[f"_{c}"]) for c in same], how)

    taken = read_committed(spark, store_path, schema).drop("committed_at")
    new = matching(new_assignments, taken, "left_anti")
    result = seating.assignment_intake(new, reservation, dining_table, taken.where("accepted"))
    commit_batch(result, store_path, uuid.uuid4().hex)
    return matching(read_committed(spark, store_path, schema).drop("committed_at"), new_assignments, "left_semi")


def run_seat_bookings(
    reservation: DataFrame, table_assignment: DataFrame, dining_table: DataFrame, out_dir: str, hold_minutes: int = 90
) -> DataFrame:
    """Give tables to the bookings that wait for some; write the new assignments and the bookings left without.

    Returns every waiting booking with its tables.
    """
    seated = cut_lineage(seat_bookings(reservation, table_assignment, dining_table, hold_minutes))
    until = F.col("reserved_at") + F.make_dt_interval(mins=F.lit(hold_minutes))
    new = seated.select("reservation_id", F.explode("table_ids").alias("table_id"), F.col("reserved_at").alias("started_at"), until.alias("ended_at"))
    write_snapshot(new, table_path(out_dir, "table_assignment"))
    write_snapshot(seated.where(F.size("table_ids") == 0).drop("table_ids"), f"{out_dir}/without_table")
    return seated


def run_reseat_tables(table_assignment: DataFrame, dining_table: DataFrame, out_dir: str) -> DataFrame:
    """Write the assignments with no table held twice, and those left without a table. Returns every one with its old and new table."""
    reseated = cut_lineage(reseat_tables(table_assignment, dining_table))
    seated = reseated.where("new_table_id IS NOT NULL").drop("table_id").withColumnRenamed("new_table_id", "table_id")
    write_snapshot(seated.select(*[f.name for f in TABLE_ASSIGNMENT.fields]), table_path(out_dir, "table_assignment"))
    write_snapshot(reseated.where("new_table_id IS NULL").drop("new_table_id"), f"{out_dir}/without_table")
    return reseated


def run_guests_by_period(reservation: DataFrame, out_dir: str) -> DataFrame:
    """Write one summary of guest names for each day, and count the guests of every period from those."""
    write_snapshot(daily_guest_summaries(reservation), f"{out_dir}/daily_guests")
    return guests_by_period(reservation.sparkSession.read.parquet(f"{out_dir}/daily_guests"))


def run_key_discovery(tables: dict[str, DataFrame], out_dir: str, near: float = 0.01) -> DataFrame:
    """Keys and near-keys of every table; the rows that break a near-key are written under its table and columns."""

    def search(name: str) -> list[tuple]:
        rows = distinct_rows(tables[name])
        keys = find_keys(rows, near)
        for key in keys:
            if key.exceptions:
                write_snapshot(rows_breaking(rows, key.columns), f"{out_dir}/{name}/{'-'.join(key.columns)}")
        return [(name, ",".join(k.columns), k.rows, k.exceptions) for k in keys]

    # Most passes are short jobs, so the tables are searched side by side.
    with ThreadPoolExecutor(len(tables)) as pool:
        found = [row for rows in pool.map(search, tables) for row in rows]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(found, "table_name string, column_set string, row_count long, exceptions long")


def run_update_reservations(
    reservation: DataFrame, condition: Column, changes: dict[str, Column], snapshot_path: str, rejected_path: str
) -> DataFrame:
    """Bulk update into a new snapshot; rows whose new values break a rule are written with the rule.

    ``condition`` and ``changes`` must give the same values each time they are
    evaluated: every output is read straight from ``reservation``.
    """
    result = bookings.update_reservations(reservation, condition, changes)
    write_snapshot(result.select(*[f.name for f in RESERVATION.fields]), snapshot_path)
    write_snapshot(result.where(F.col("status") == "rejected"), rejected_path)
    return result.drop("failed_rules")


def run_delete_reservations(
    reservation: DataFrame, condition: Column, children: list[DataFrame], snapshot_path: str, blocked_path: str
) -> DataFrame:
    """Write a snapshot without the deleted bookings and report the blocked ones."""
    result = bookings.delete_reservations(reservation, condition, children)
    write_snapshot(result.where(F.col("status") != "deleted").drop("status"), snapshot_path)
    write_snapshot(result.where(F.col("status") == "blocked"), blocked_path)
    return result


# ---------------------------------------------------------------- orders


def run_line_changes(
    line_change: DataFrame,
    order_line: DataFrame,
    meal_order: DataFrame,
    dish: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Apply the change feed: write the lines, then the orders with new totals, then the report.

    Lines and totals cannot be written atomically together, so the lines go
    first; an interrupted run leaves drift that the drift audit finds.
    Returns the new order totals.
    """
    applied = orders.apply_line_changes(line_change, order_line, meal_order, dish, materialize=True)
    write_snapshot(applied["lines"], table_path(out_dir, "order_line"))
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in MEAL_ORDER.fields]
    write_snapshot(applied["totals"].select(*declared), table_path(out_dir, "meal_order"))
    write_snapshot(applied["rejected"], f"{out_dir}/rejected_changes")
    spark = line_change.sparkSession
    written = spark.read.parquet(table_path(out_dir, "meal_order"))
    return written.withColumn("total", F.col("total").cast("decimal(38,2)"))


# ---------------------------------------------------------------- access


def run_extracts(
    df: DataFrame,
    access_grant: DataFrame,
    resource: str,
    out_path: str,
    rows_per_file: int = 1_000_000,
    files_per_task: int = 100,
) -> DataFrame:
    """Write one extract folder per principal; return the extracts.

    Each principal's rows are spread over as many write tasks as its size
    needs (one per ``rows_per_file`` rows), so a principal with a
    whole-resource grant does not land in a single task and small ones
    produce one file each instead of one per task. The spread is a hash of
    the row, so a retried task writes the same rows to the same place;
    exact copies of one row share a task.

    With many principals most of the time goes into creating files, so a
    task gets about ``files_per_task`` of them and moves them into place
    itself; one by one at the end of the job would take longer than writing
    them. The folder is complete once it holds ``_SUCCESS``.
    """
    # Rows by principal follow from the grants and the rows by employee; no extract is built to count it.
    per_employee = df.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_rows"))
    sizes = cut_lineage(
        entitled_rows(per_employee, access_grant, resource)
        .groupBy("principal")
        .agg(F.ceil(F.sum("_rows") / rows_per_file).cast("long").alias("_files"))
    )
    files = sizes.agg(F.sum("_files")).first()[0] or 0
    grants = access_grant.join(sizes, "principal")
    spread = entitled_rows(df, grants, resource, carry=["_files"]).withColumn(
        "_bucket", F.pmod(F.xxhash64(*df.columns), F.col("_files"))
    )
    (
        spread.repartition(files // files_per_task + 1, "principal", "_bucket")
        .drop("_files", "_bucket")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", rows_per_file)
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy("principal")
        .parquet(out_path)
    )
    schema = T.StructType([*df.schema.fields, T.StructField("principal", T.StringType())])
    return df.sparkSession.read.schema(schema).parquet(out_path).select("principal", *df.columns)


# ---------------------------------------------------------------- quality gate

GATE_OUTCOME = "outcome"


def _judge(df: DataFrame, table: str, clean_parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of one table with the sorted names of the rules they break.

    Checks and widths are row rules. A key value held by several distinct
    rows or with a NULL part fails ``pk``. A reference fails ``fk_<column>``
    when its value is missing from the parent's clean rows, so the clean
    snapshots are closed under their references.
    """
    columns = df.columns
    key = list(PRIMARY_KEYS[table])
    # A hash skips NULLs, so it also takes in which columns are NULL.
    row_hash = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    repeated = cut_lineage(
        df.groupBy(*key)
        .agg(F.min(row_hash).alias("_first"), F.max(row_hash).alias("_last"))
        .where("_first != _last")
        .select(*key, F.lit(True).alias("_repeated"))
    )
    # Few keys repeat: as a stored table of known size they travel to the rows, not the rows to them.
    rows = df.distinct().join(repeated, key, "left")
    flags = [(c.rule, ~c.predicate()) for c in quality.CHECKS if c.table == table]
    flags += [(f"width_{c}", F.length(c) > w) for t, c, w in TEXT_WIDTHS if t == table]
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    flags.append(("pk", null_key | F.col("_repeated").isNotNull()))
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child != table:
            continue
        # A clean parent's key is unique.
        known = clean_parents[parent].select(
            F.col(parent_column).alias(f"_ref_{column}"), F.lit(True).alias(f"_has_{column}")
        )
        rows = rows.join(known, rows[column] == known[f"_ref_{column}"], "left").drop(f"_ref_{column}")
        flags.append((f"fk_{column}", F.col(column).isNotNull() & F.col(f"_has_{column}").isNull()))
    reasons = bookings.sorted_reasons(flags)
    return rows.select(*columns, reasons.alias("reasons"))


def run_quality_gate(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write a clean snapshot and a quarantine of each stored table; return per-table counts.

    Each table is written once to ``{out_dir}/{table}``, partitioned by
    ``outcome``: ``outcome=clean`` holds the rows that pass every rule
    (exact repeats collapsed to one), ``outcome=quarantine`` the others with
    their reasons. Parents are written first and children check their
    references against the parents' clean partitions on disk, so no table
    is computed twice.
    """
    spark = next(iter(tables.values())).sparkSession
    parents_first = sorted(STORED_TABLES, key=lambda t: any(fk[0] == t for fk in FOREIGN_KEYS))
    written: dict[str, DataFrame] = {}
    clean: dict[str, DataFrame] = {}
    for table in parents_first:
        judged = _judge(tables[table], table, clean)
        outcome = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
        path = f"{out_dir}/{table}"
        judged.withColumn(GATE_OUTCOME, outcome).write.mode("errorifexists").partitionBy(GATE_OUTCOME).parquet(path)
        schema = T.StructType(judged.schema.fields + [T.StructField(GATE_OUTCOME, T.StringType(), True)])
        written[table] = spark.read.schema(schema).parquet(path)
        clean[table] = written[table].where(F.col(GATE_OUTCOME) == "clean")
    summaries = [
        written[table]
        .agg(
            F.count_if(F.col(GATE_OUTCOME) == "clean").alias("clean_rows"),
            F.count_if(F.col(GATE_OUTCOME) == "quarantine").alias("quarantined_rows"),
        )
        .select(
            F.lit(table).alias("table_name"),
            F.lit(tables[table].agg(F.count(F.lit(1))).scalar()).alias("stored_rows"),
            "clean_rows",
            "quarantined_rows",
        )
        for table in STORED_TABLES
    ]
    return reduce(DataFrame.unionByName, summaries)
