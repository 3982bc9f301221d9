"""Which columns identify the rows of a table, exactly or nearly.

Sets of columns are tried by size; a set that holds a key found before is
skipped. One pass over the table estimates the distinct values of all sets of
a size, and only those close to the number of rows are counted exactly.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasserie.sources.sinks import cut_lineage

_ERROR = 0.02  # standard error of an estimate; five of them are allowed for


class Key(NamedTuple):
    columns: tuple[str, ...]
    rows: int
    exceptions: int


def _complete(columns: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])


def find_keys(rows: DataFrame, near: float = 0.01) -> list[Key]:
    """Smallest column sets whose values tell the distinct ``rows`` apart, but for a share of at most ``near``.

    A row is an exception if a value of the set is missing or if another row
    has the same values; of such rows one counts as told apart.
    """
    total = rows.count()
    found: list[Key] = []
    for size in range(1, len(rows.columns) + 1 if total else 1):
        sets = [s for s in combinations(rows.columns, size) if not any(set(k.columns) <= set(s) for k in found)]
        if not sets:
            break
        values = [F.when(_complete(s), F.xxhash64(*s)) for s in sets]
        estimates = rows.agg(*(F.approx_count_distinct(v, _ERROR).alias(f"n{i}") for i, v in enumerate(values))).first()
        likely = [s for s, n in zip(sets, estimates) if n >= total * (1 - near) * (1 - 5 * _ERROR)]
        counts = [rows.where(_complete(s)).select(*s).distinct().agg(F.lit(i).alias("i"), F.count(F.lit(1)).alias("n")) for i, s in enumerate(likely)]
        for r in reduce(DataFrame.unionByName, counts).collect() if counts else []:
            if total - r.n <= near * total:
                found.append(Key(likely[r.i], total, total - r.n))
    return found


def rows_breaking(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows in which a value of ``columns`` is missing, or that share all of them with another row."""
    repeated = rows.where(_complete(columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return rows.where(~_complete(columns)).unionByName(rows.join(repeated, list(columns), "left_semi"))


def distinct_rows(table: DataFrame) -> DataFrame:
    """The table without repeated rows, stored once for all passes."""
    return cut_lineage(table.distinct())
