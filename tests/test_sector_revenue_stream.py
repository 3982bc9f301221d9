"""Sector takings from a feed that arrives out of order, in pieces and with
repeats, against the full report over the lines that the feed leaves."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import shutil
import time

from brasserie.operators.orders import apply_line_changes
from brasserie.operators.sectors import sector_revenue
from brasserie.streaming.sector_revenue import run_sector_revenue_stream
from tests.restaurant import frame, money

WHEN = dt.datetime(2024, 1, 1)


def _tables(spark, rng: random.Random) -> dict:
    """Invented rows: orders with no, one or two bookings, repeated rows, unknown dishes and unknown quantities."""
    bookings = [(i, f"guest-{i}", 2, WHEN, rng.choice(["Etage", "Terasse", "etage", None])) for i in range(1, 9)]
    links = [(order, rng.randrange(1, 10)) for order in range(1, 12) for _ in range(rng.choice([0, 1, 1, 2]))]
    lines = [(rng.randrange(1, 13), rng.randrange(1, 6), rng.choice([None, 1, 2, 3])) for _ in range(40)]
    return {
        "reservation": frame(spark, "reservation", bookings + bookings[:1]),
        "reservation_order": frame(spark, "reservation_order", links),
        "meal_order": frame(spark, "meal_order", [(i, WHEN, money("1")) for i in range(1, 11)]),
        "order_line": frame(spark, "order_line", lines),
        "dish": frame(spark, "dish", [(i, f"dish-{i}", price, "entree") for i, price in [(1, money("2.5")), (2, money("4")), (3, None), (4, money("7"))]]),
    }


def _takings(df) -> dict:
    rows = df.collect()
    found = {r.sector: (r.order_lines, r.revenue) for r in rows}
    assert len(found) == len(rows)
    return found


def test_restarted_stream_equals_the_report_over_the_changed_lines(spark, scratch):
    rng = random.Random(5)
    t = _tables(spark, rng)
    changes = [
        (seq, WHEN, rng.randrange(1, 13), rng.randrange(1, 6), rng.choice([None, 0, 1, 2, 5]), rng.choice([1, 1, -1, 0]))
        for seq in range(1, 241)
    ]
    arrivals = rng.sample(changes, len(changes))
    pieces = [arrivals[:100], arrivals[100:180], arrivals[60:120], arrivals[180:]]  # the third only repeats
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    os.makedirs(feed)

    def run():
        return _takings(run_sector_revenue_stream(spark, feed, **t, out_dir=out, max_files_per_trigger=1, orders_per_span=4, merge_every=2))

    def due(rows):
        left = apply_line_changes(frame(spark, "line_change", rows), t["order_line"], t["meal_order"], t["dish"])["lines"]
        return _takings(sector_revenue(**{**t, "order_line": left}))

    assert run() == _takings(sector_revenue(**t))  # nothing has arrived
    for i, piece in enumerate(pieces):
        frame(spark, "line_change", piece).coalesce(1).write.parquet(f"{scratch}/piece-{i}")
        landed = shutil.copy(glob.glob(f"{scratch}/piece-{i}/part-*.parquet")[0], feed)
        os.utime(landed, (time.time() + i, time.time() + i))
        if i == 1:
            assert run() == due(arrivals[:180])
    assert run() == due(changes)
    assert run() == due(changes)


def test_takings_end_when_every_line_is_deleted(spark, scratch):
    t = _tables(spark, random.Random(6))
    keys = t["order_line"].select("order_id", "dish_id").distinct().collect()
    feed = f"{scratch}/feed.parquet"
    frame(spark, "line_change", [(i, WHEN, k.order_id, k.dish_id, None, -1) for i, k in enumerate(keys)]).write.parquet(feed)
    assert _takings(run_sector_revenue_stream(spark, feed, **t, out_dir=f"{scratch}/out")) == {}
