"""Tables given to waiting bookings: nobody shares one, none is spare, and nobody is turned away while seats are free."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from brasserie.operators.placement import seat_bookings
from brasserie.plans import jobs
from brasserie.sources import Tables
from tests.restaurant import at, frame, frames

HOLD = dt.timedelta(minutes=90)
ALWAYS = dt.datetime(9999, 1, 1)


def check_placement(found, assignments, tables, hold=HOLD):
    """The rules of a placement, by comparing every booking with every hold of its day."""
    seats = {t: n for t, n in tables if n and n >= 1}
    holds = [(t, a, b or ALWAYS, None) for _, t, a, b in assignments if t is not None and a is not None and (b is None or b > a)]
    stored, new_by_day = holds, {}
    for r in found:
        new_by_day.setdefault(r.reserved_at.date(), []).extend((t, r.reserved_at, r.reserved_at + hold, r.reservation_id) for t in r.table_ids)
    for r in found:
        begin, end = r.reserved_at, r.reserved_at + hold
        near = stored + new_by_day.get(begin.date(), [])
        taken = {t for t, a, b, own in near if own != r.reservation_id and a < end and begin < b}
        own = [seats[t] for t in r.table_ids]
        assert len(set(r.table_ids)) == len(r.table_ids)
        assert not taken & set(r.table_ids)
        if own:
            assert sum(own) >= r.party_size > sum(own) - min(own)
        else:
            assert sum(n for t, n in seats.items() if t not in taken) < r.party_size


@pytest.mark.parametrize(("seed", "n_tables"), [(1, 6), (2, 25), (3, 120), (4, 0)])
def test_random_evenings(spark, seed, n_tables):
    rng = random.Random(seed)
    tables = [(10 * i, rng.choice([2, 2, 4, 4, 6, 0, None])) for i in range(n_tables)]
    time = lambda: at(rng.choice(["03-01", "03-02"]), f"{rng.choice([11, 12, 13, 14, 19, 20, 21, 22])}:{rng.choice(['00', '15', '40'])}")
    assignments = []
    for i in range(30):
        start = rng.choice([None, time(), time(), time()])
        end = rng.choice([None, time(), time(), time() + dt.timedelta(hours=3)]) if rng.random() < 0.9 else None
        assignments.append((1000 + i, 10 * rng.randrange(n_tables + 1), start, end))
    bookings = [(i, None, rng.choice([1, 2, 3, 4, 5, 8, 13]), time(), None) for i in range(60)]
    found = seat_bookings(
        frame(spark, "reservation", bookings), frame(spark, "table_assignment", assignments), frame(spark, "dining_table", tables)
    ).collect()
    assert sorted(r.reservation_id for r in found) == list(range(60))
    check_placement(found, assignments, tables)


def test_only_clear_bookings_without_tables_wait(spark, scratch):
    t = frames(spark)
    more = [
        (10, "a", 3, at("05-04", "12:30"), None),
        (10, "a", 5, at("05-04", "12:30"), None),  # repeated with a larger party
        (11, "b", 2, at("05-04", "12:30"), None),
        (11, "b", 2, None, None),  # no agreement on the time
        (12, "c", 2, at("05-04", "16:00"), None),
        (13, "d", 0, at("05-04", "12:30"), None),
        (14, "e", None, at("05-04", "12:30"), None),
        (15, "f", 99, at("05-04", "22:59"), None),
    ]
    found = jobs.run_seat_bookings(t["reservation"].union(frame(spark, "reservation", more)), t["table_assignment"], t["dining_table"], scratch)
    rows = {r.reservation_id: r for r in found.collect()}
    assert {i: r.party_size for i, r in rows.items()} == {6: 1, 10: 5, 15: 99}
    assert [r.reservation_id for r in spark.read.parquet(f"{scratch}/without_table").collect()] == [15]
    new = Tables(spark, scratch).table_assignment.collect()
    assert sorted((r.reservation_id, r.table_id) for r in new) == sorted((i, x) for i, r in rows.items() for x in r.table_ids)
    assert all(r.ended_at - r.started_at == HOLD for r in new)


def test_no_waiting_booking(spark):
    t = frames(spark)
    assert seat_bookings(t["reservation"].where("reservation_id < 6"), t["table_assignment"], t["dining_table"]).isEmpty()
    with pytest.raises(ValueError, match="hold lasts"):
        seat_bookings(t["reservation"], t["table_assignment"], t["dining_table"], 300)


def test_whole_tables(spark, small_dir):
    t = Tables(spark, small_dir)
    found = seat_bookings(t.reservation, t.table_assignment, t.dining_table).collect()
    check_placement(found, [tuple(r) for r in t.table_assignment.collect()], [tuple(r) for r in t.dining_table.collect()])
