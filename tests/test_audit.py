"""The nightly constraint audit against its DuckDB statement."""

from __future__ import annotations

import os

import duckdb
import pytest

from brasserie.operators.quality import CONSTRAINT_REPORT_SQL
from brasserie.plans import queries as q
from tests.test_against_sql import TABLES


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_constraint_report_counts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    want = {(r[0], r[1], r[2]): (r[3], r[4]) for r in con.execute(CONSTRAINT_REPORT_SQL).fetchall()}
    rows = q.constraint_report(spark, data_dir).collect()
    got = {(r.table_name, r.kind, r.rule): (r.rows_checked, r.violations) for r in rows}
    assert len(rows) == 28
    assert got == want
    assert all(r.definition for r in rows)
    assert [(r.table_name, r.kind, r.rule) for r in rows] == sorted((r.table_name, r.kind, r.rule) for r in rows)
