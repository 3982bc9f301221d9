"""Reseating: no table held twice, as many holds as possible stay, and nobody is left out who could be seated."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from brasserie.operators.reseating import reseat_tables
from brasserie.sources import Tables
from tests.restaurant import frame

FAR = dt.datetime(9999, 1, 1)


def most_together(holds):
    """Size of the largest set of holds that do not overlap, by dynamic programming over their ends."""
    holds = sorted(holds, key=lambda h: h[1])
    best = [0]
    for i, (start, _) in enumerate(holds):
        before = sum(1 for h in holds[:i] if h[1] <= start)
        best.append(max(best[-1], best[before] + 1))
    return best[-1]


def check(assignments, tables, rows):
    seats = {t: n or 0 for t, n in tables}
    valid = {a for a in assignments if a[1] in seats and a[2] and (a[3] is None or a[3] > a[2])}
    assert sorted(map(str, valid)) == sorted(str(tuple(r)[:4]) for r in rows)
    old, new = defaultdict(list), defaultdict(list)
    for r in rows:
        old[r.table_id].append((r.started_at, r.ended_at or FAR))
        if r.new_table_id is not None:
            new[r.new_table_id].append((r.started_at, r.ended_at or FAR))
            assert r.new_table_id == r.table_id or seats[r.new_table_id] >= seats[r.table_id]
    for holds in new.values():
        holds.sort()
        assert all(a[1] <= b[0] for a, b in zip(holds, holds[1:]))
    for table, holds in old.items():
        assert sum(1 for r in rows if r.table_id == r.new_table_id == table) == most_together(holds)
    for r in rows:
        if r.new_table_id is None:
            end = r.ended_at or FAR
            for table, n in seats.items():
                assert n < seats[r.table_id] or any(a < end and b > r.started_at for a, b in new[table])


@pytest.mark.parametrize(("hours", "tables"), [(400, 12), (60, 9), (900, 30)])
def test_random_holds(spark, hours, tables):
    rng = random.Random(hours)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        begins = start + dt.timedelta(hours=rng.randrange(hours))
        length = rng.choice([1, 2, 2, 3, 12, -1, 30 if hours > 400 else 4, None if i % 9 == 0 else 2])
        rows.append((i // 2, rng.choice([*range(tables), None, 99]), begins if i % 40 else None, begins + dt.timedelta(hours=length) if length else None))
    seats = [(t, rng.choice([2, 2, 4, None])) for t in range(tables)]
    got = reseat_tables(frame(spark, "table_assignment", rows + rows[:20]), frame(spark, "dining_table", seats)).collect()
    check(rows, seats, got)


def test_sample_data(spark, small_dir):
    t = Tables(spark, small_dir)
    got = reseat_tables(t.table_assignment, t.dining_table).collect()
    check([tuple(r) for r in t.table_assignment.collect()], [tuple(r) for r in t.dining_table.collect()], got)
    assert 0 < sum(r.table_id != r.new_table_id for r in got) < len(got) / 5


def test_no_assignments(spark):
    assert reseat_tables(frame(spark, "table_assignment", []), frame(spark, "dining_table", [(1, 2)])).collect() == []
