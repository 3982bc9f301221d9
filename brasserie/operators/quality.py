"""Integrity rules as data-quality jobs.

The stored tables carry no enforced constraints, so the key, reference, width
and check rules of the model run as jobs over whole tables and return the
offending rows. A check fails only when its predicate is false: NULL passes,
as in a SQL CHECK constraint.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasserie.functions import service_hours
from brasserie.schema import (
    CATEGORIES,
    FOREIGN_KEYS,
    MINIMUM_SALARY,
    PRIMARY_KEYS,
    SECTORS,
    STORED_TABLES,
    TABLE_SEAT_SIZES,
    TEXT_WIDTHS,
)


@dataclass(frozen=True)
class Check:
    rule: str
    table: str
    column: str
    definition: str
    predicate: Callable[[], Column]


# The eleven check rules of the model, ch01 to ch11.
CHECKS: tuple[Check, ...] = (
    Check("ch01", "dining_table", "seats", "seats in (2, 4)", lambda: F.col("seats").isin(*TABLE_SEAT_SIZES)),
    Check("ch02", "employee", "salary", "salary >= 1500", lambda: F.col("salary") >= MINIMUM_SALARY),
    Check("ch03", "employee", "email", "email like '%@%'", lambda: F.col("email").contains("@")),
    Check(
        "ch04",
        "dish",
        "category",
        "category in ('entree', 'resistance', 'dessert', 'boisson')",
        lambda: F.col("category").isin(*CATEGORIES),
    ),
    Check("ch05", "order_line", "quantity", "quantity > 0", lambda: F.col("quantity") > 0),
    Check("ch06", "order_service", "tip", "tip >= 0", lambda: F.col("tip") >= 0),
    Check("ch07", "table_assignment", "ended_at", "started_at < ended_at", lambda: F.col("started_at") < F.col("ended_at")),
    Check(
        "ch08",
        "reservation",
        "reserved_at",
        "hour(reserved_at) between 11 and 14 or between 19 and 22",
        lambda: service_hours("reserved_at"),
    ),
    Check("ch09", "reservation", "party_size", "party_size > 0", lambda: F.col("party_size") > 0),
    Check("ch10", "reservation", "sector", "sector in ('Interieur', 'Terasse', 'Etage')", lambda: F.col("sector").isin(*SECTORS)),
    Check("ch11", "dish", "price", "price > 0", lambda: F.col("price") > 0),
)
CHECKS_BY_RULE = {c.rule: c for c in CHECKS}


def violations(df: DataFrame, rule: str) -> DataFrame:
    """Rows of ``df`` whose check predicate is false; NULL passes."""
    return df.where(~CHECKS_BY_RULE[rule].predicate())


def check_table_seats(dining_table: DataFrame) -> DataFrame:
    """Tables whose seat count is neither 2 nor 4."""
    return violations(dining_table, "ch01")


def check_minimum_salary(employee: DataFrame) -> DataFrame:
    """Employees paid under the minimum salary."""
    return violations(employee, "ch02")


def check_email(employee: DataFrame) -> DataFrame:
    """Employees whose email has no @."""
    return violations(employee, "ch03")


def check_dish_category(dish: DataFrame) -> DataFrame:
    """Dishes whose category is not one of the four courses, compared exactly."""
    return violations(dish, "ch04")


def check_quantity(order_line: DataFrame) -> DataFrame:
    """Order lines whose quantity is not positive."""
    return violations(order_line, "ch05")


def check_tip(order_service: DataFrame) -> DataFrame:
    """Service rows with a negative tip."""
    return violations(order_service, "ch06")


def check_service_hours(reservation: DataFrame) -> DataFrame:
    """Bookings outside lunch (11-14) and dinner (19-22) hours."""
    return violations(reservation, "ch08")


def check_party_size(reservation: DataFrame) -> DataFrame:
    """Bookings whose party size is not positive."""
    return violations(reservation, "ch09")


def check_sector(reservation: DataFrame) -> DataFrame:
    """Bookings whose sector is not exactly one of the three sectors."""
    return violations(reservation, "ch10")


def check_dish_price(dish: DataFrame) -> DataFrame:
    """Dishes whose price is not positive."""
    return violations(dish, "ch11")


def _check_sql(rule: str, table: str, predicate: str) -> str:
    return f"SELECT * FROM {table} WHERE NOT ({predicate})"


CHECK_TABLE_SEATS_SQL = _check_sql("ch01", "dining_table", "seats IN (2, 4)")
CHECK_MINIMUM_SALARY_SQL = _check_sql("ch02", "employee", "salary >= 1500")
CHECK_EMAIL_SQL = _check_sql("ch03", "employee", "email LIKE '%@%'")
CHECK_DISH_CATEGORY_SQL = _check_sql("ch04", "dish", "category IN ('entree', 'resistance', 'dessert', 'boisson')")
CHECK_QUANTITY_SQL = _check_sql("ch05", "order_line", "quantity > 0")
CHECK_TIP_SQL = _check_sql("ch06", "order_service", "tip >= 0")
CHECK_SERVICE_HOURS_SQL = _check_sql(
    "ch08", "reservation", "hour(reserved_at) BETWEEN 11 AND 14 OR hour(reserved_at) BETWEEN 19 AND 22"
)
CHECK_PARTY_SIZE_SQL = _check_sql("ch09", "reservation", "party_size > 0")
CHECK_SECTOR_SQL = _check_sql("ch10", "reservation", "sector IN ('Interieur', 'Terasse', 'Etage')")
CHECK_DISH_PRICE_SQL = _check_sql("ch11", "dish", "price > 0")


# ---------------------------------------------------------------- keys


def _key_text(key: tuple[str, ...]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in key])


def spread_by_key(df: DataFrame, key: tuple[str, ...], rows_per_task: int = 2_000_000) -> DataFrame:
    """``df`` with equal keys in one task, in as many tasks as its rows need.

    Nearly every row has a key of its own, so counting rows by key before they
    are spread saves nothing and holds all keys of a large file in one task.
    """
    return df.repartition(max(1, math.ceil(df.count() / rows_per_task)), *key)


def key_violations(df: DataFrame, table_name: str, key: tuple[str, ...]) -> DataFrame:
    """Key values of one table that have a NULL part or occur in more than one row."""
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return (
        spread_by_key(df.select(*key), key)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(has_null | (F.col("row_count") > 1))
        .select(
            F.lit(table_name).alias("table_name"),
            _key_text(key).alias("key_text"),
            "row_count",
            F.when(has_null, F.lit("null_key")).otherwise(F.lit("duplicate")).alias("reason"),
        )
    )


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate or NULL keys in the nine stored tables."""
    parts = [key_violations(tables[name], name, PRIMARY_KEYS[name]) for name in STORED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def _pk_sql(table: str, key: tuple[str, ...]) -> str:
    text = " || '|' || ".join(f"COALESCE(CAST({k} AS VARCHAR), 'NULL')" for k in key)
    nulls = " OR ".join(f"{k} IS NULL" for k in key)
    return (
        f"SELECT '{table}' AS table_name, {text} AS key_text, COUNT(*)::BIGINT AS row_count, "
        f"CASE WHEN {nulls} THEN 'null_key' ELSE 'duplicate' END AS reason "
        f"FROM {table} GROUP BY {', '.join(key)} HAVING COUNT(*) > 1 OR {nulls}"
    )


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_pk_sql(t, PRIMARY_KEYS[t]) for t in STORED_TABLES)


def reference_violations(child: DataFrame, parent: DataFrame, child_column: str, parent_column: str) -> DataFrame:
    """Non-NULL child values missing from the parent, with the child rows carrying each.

    Values of both tables meet in one grouping, spread over as many tasks as
    their rows need. A value costs a task one group, however many rows carry it.
    """
    children = child.select(F.col(child_column).alias("missing_id"), F.lit(True).alias("_child"))
    parents = parent.select(F.col(parent_column).alias("missing_id"), F.lit(False).alias("_child"))
    values = children.unionByName(parents).where(F.col("missing_id").isNotNull())
    counted = spread_by_key(values, ("missing_id",)).groupBy("missing_id").agg(
        F.count(F.lit(1)).alias("child_rows"), F.count_if(~F.col("_child")).alias("_parents")
    )
    return counted.where("_parents = 0").drop("_parents")


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan child values for the eight references between the stored tables."""
    parts = [
        reference_violations(tables[child], tables[parent], column, parent_column).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), "missing_id", "child_rows"
        )
        for child, column, parent, parent_column in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, {col} AS missing_id, COUNT(*)::BIGINT AS child_rows "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
    f"GROUP BY {col}"
    for c, col, p, pc in FOREIGN_KEYS
)


# ---------------------------------------------------------------- widths


def length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than their declared width, in code points; NULL passes.

    Each table is scanned once: rows with any over-long column are kept, then
    unfolded into one row per over-long column.
    """
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, column, width in TEXT_WIDTHS:
        by_table.setdefault(table, []).append((column, width))
    parts = []
    for table, columns in by_table.items():
        key = PRIMARY_KEYS[table][0]
        too_long = reduce(lambda a, b: a | b, [F.length(c) > w for c, w in columns])
        cells = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.length(c).cast("int").alias("length"),
                    F.lit(w).cast("int").alias("max_length"),
                )
                for c, w in columns
            ]
        )
        parts.append(
            tables[table]
            .where(too_long)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.inline(cells))
            .where(F.col("length") > F.col("max_length"))
        )
    return reduce(DataFrame.unionByName, parts)


LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {PRIMARY_KEYS[t][0]} AS row_id, '{c}' AS column_name, "
    f"CAST(length({c}) AS INTEGER) AS length, {w} AS max_length FROM {t} WHERE length({c}) > {w}"
    for t, c, w in TEXT_WIDTHS
)


# ---------------------------------------------------------------- audit


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Nightly audit: the 28 key and check rules and each rule's violating rows.

    Each table is profiled in one grouped pass over its key: the groups give
    the key rule (rows with a NULL key part plus every row of a repeated
    key), and per-group counts of failed predicates add up to each check's
    violations. A reference rule counts child rows whose non-NULL value has
    no parent. The one-row profile of each table is unpivoted into one row
    per rule.
    """
    kinds: dict[str, tuple[str, str]] = {c.rule: ("check", c.definition) for c in CHECKS}
    parts = []
    for table in STORED_TABLES:
        key = PRIMARY_KEYS[table]
        checks = [c for c in CHECKS if c.table == table]
        has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        groups = spread_by_key(tables[table], key).groupBy(*key).agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(~c.predicate()).alias(c.rule) for c in checks]
        )
        pk_rule = f"pk_{table}"
        kinds[pk_rule] = ("primary_key", f"primary key ({', '.join(key)})")
        profile = groups.agg(
            F.sum("_rows").alias("rows_checked"),
            F.sum(F.when(has_null | (F.col("_rows") > 1), F.col("_rows")).otherwise(0)).alias(pk_rule),
            *[F.sum(c.rule).alias(c.rule) for c in checks],
        )
        rules = [c.rule for c in checks] + [pk_rule]
        for child, column, parent, parent_column in FOREIGN_KEYS:
            if child != table:
                continue
            fk_rule = f"fk_{child}_{column}"
            kinds[fk_rule] = ("foreign_key", f"{column} references {parent} ({parent_column})")
            orphans = reference_violations(tables[child], tables[parent], column, parent_column)
            profile = profile.withColumn(fk_rule, orphans.agg(F.sum("child_rows")).scalar())
            rules.append(fk_rule)
        counts = profile.select(
            F.coalesce(F.col("rows_checked"), F.lit(0)).cast("bigint").alias("rows_checked"),
            *[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r) for r in rules],
        )
        parts.append(
            counts.unpivot(["rows_checked"], rules, "rule", "violations").withColumn("table_name", F.lit(table))
        )
    kind_of = F.create_map(*[x for rule, (kind, _) in kinds.items() for x in (F.lit(rule), F.lit(kind))])
    text_of = F.create_map(*[x for rule, (_, text) in kinds.items() for x in (F.lit(rule), F.lit(text))])
    return (
        reduce(DataFrame.unionByName, parts)
        .select(
            "table_name",
            kind_of[F.col("rule")].alias("kind"),
            "rule",
            text_of[F.col("rule")].alias("definition"),
            "rows_checked",
            "violations",
        )
        .orderBy("table_name", "kind", "rule")
    )


def _constraint_report_sql() -> str:
    sql_predicates = {
        "ch01": "seats IN (2, 4)",
        "ch02": "salary >= 1500",
        "ch03": "email LIKE '%@%'",
        "ch04": "category IN ('entree', 'resistance', 'dessert', 'boisson')",
        "ch05": "quantity > 0",
        "ch06": "tip >= 0",
        "ch07": "started_at < ended_at",
        "ch08": "hour(reserved_at) BETWEEN 11 AND 14 OR hour(reserved_at) BETWEEN 19 AND 22",
        "ch09": "party_size > 0",
        "ch10": "sector IN ('Interieur', 'Terasse', 'Etage')",
        "ch11": "price > 0",
    }
    parts = [
        f"SELECT '{c.table}' AS table_name, 'check' AS kind, '{c.rule}' AS rule, "
        f"COUNT(*)::BIGINT AS rows_checked, COUNT(*) FILTER (WHERE NOT ({sql_predicates[c.rule]}))::BIGINT AS violations "
        f"FROM {c.table}"
        for c in CHECKS
    ]
    for t in STORED_TABLES:
        key = PRIMARY_KEYS[t]
        nulls = " OR ".join(f"{k} IS NULL" for k in key)
        parts.append(
            f"SELECT '{t}', 'primary_key', 'pk_{t}', "
            f"(SELECT COUNT(*) FROM {t})::BIGINT, "
            f"COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, BOOL_OR({nulls}) AS z FROM {t} "
            f"GROUP BY {', '.join(key)}) g WHERE z OR n > 1), 0)::BIGINT"
        )
    for c, col, p, pc in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{c}', 'foreign_key', 'fk_{c}_{col}', (SELECT COUNT(*) FROM {c})::BIGINT, "
            f"(SELECT COUNT(*) FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))::BIGINT"
        )
    return "SELECT table_name, kind, rule, rows_checked, violations FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


# The definition column is free text, so the statement compares the other five.
CONSTRAINT_REPORT_SQL = _constraint_report_sql()
