"""Set-based jobs against plain Python replays of the same rules."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from brasserie.operators import orders, reports, seating
from tests.restaurant import frame


def _records(path):
    return pq.read_table(path).to_pylist()


def replay_changes(changes, lines, meal_orders, dishes):
    """Apply the feed one change at a time, in change_seq order."""
    prices = {d["dish_id"]: d["price"] for d in dishes}
    totals = {o["order_id"]: o["total"] for o in meal_orders}
    poisoned = set()
    held = collections.defaultdict(list)
    for line in lines:
        held[(line["order_id"], line["dish_id"])].append(line["quantity"])
    seen = {}
    for c in changes:
        seen.setdefault(c["change_seq"], c)

    def add(order, amount):
        if order not in totals:
            return
        if amount is None or totals[order] is None:
            poisoned.add(order)
        else:
            totals[order] += amount

    for seq in sorted(seen):
        c = seen[seq]
        key = (c["order_id"], c["dish_id"])
        price = prices.get(c["dish_id"])
        if c["sign"] == 1:
            q = c["quantity"]
            if c["order_id"] in totals and c["dish_id"] in prices and (q is None or q >= 1) and not held[key]:
                held[key] = [q]
                add(c["order_id"], None if q is None or price is None else price * q)
        elif c["sign"] == -1 and c["dish_id"] in prices and held[key]:
            for q in held[key]:
                add(c["order_id"], None if q is None or price is None else -price * q)
            held[key] = []
    result = {o: (None if o in poisoned else t) for o, t in totals.items()}
    remaining = collections.Counter((o, d, q) for (o, d), qs in held.items() for q in qs)
    return result, remaining


def check_changes(spark, change_rows, line_rows, order_rows, dish_rows):
    want_totals, want_lines = replay_changes(change_rows, line_rows, order_rows, dish_rows)
    applied = orders.apply_line_changes(
        frame(spark, "line_change", [tuple(r.values()) for r in change_rows]),
        frame(spark, "order_line", [tuple(r.values()) for r in line_rows]),
        frame(spark, "meal_order", [tuple(r.values()) for r in order_rows]),
        frame(spark, "dish", [tuple(r.values()) for r in dish_rows]),
    )
    got_totals = {r.order_id: r.total for r in applied["totals"].collect()}
    got_lines = collections.Counter((r.order_id, r.dish_id, r.quantity) for r in applied["lines"].collect())
    assert got_totals == want_totals
    assert got_lines == want_lines


def test_change_feed_on_sample_data(spark, small_dir):
    check_changes(
        spark,
        _records(f"{small_dir}/line_change.parquet"),
        _records(f"{small_dir}/order_line.parquet"),
        _records(f"{small_dir}/meal_order.parquet"),
        _records(f"{small_dir}/dish.parquet"),
    )


def test_change_feed_tricky_sequences(spark):
    when = dt.datetime(2024, 1, 1)
    dishes = [{"dish_id": d, "dish_name": f"d{d}", "price": Decimal(p) if p else None, "category": "entree"}
              for d, p in [(1, "2.50"), (2, "4.00"), (3, None)]]
    meal_orders = [{"order_id": o, "ordered_at": when, "total": Decimal(t) if t else None}
                   for o, t in [(10, "10.00"), (11, "0.00"), (12, None), (13, "5.00")]]
    lines = [{"order_id": o, "dish_id": d, "quantity": q}
             for o, d, q in [(10, 1, 2), (10, 1, 3), (11, 2, 1), (13, 1, None), (14, 1, 4), (11, 98, 2)]]
    seq = [
        (1, 10, 1, 9, 1),  # insert where lines exist: ignored
        (2, 10, 1, 0, -1),  # delete both stored lines (2 and 3 portions)
        (3, 10, 1, 1, -1),  # nothing left to delete
        (4, 10, 1, 6, 1),  # insert now applies
        (5, 10, 1, 6, -1),  # and is deleted again, with its own quantity
        (6, 11, 2, None, -1),
        (7, 11, 2, 0, 1),  # quantity below 1
        (8, 11, 2, None, 1),  # NULL quantity passes and poisons the total
        (9, 11, 99, 1, 1),  # unknown dish
        (10, 98, 1, 1, 1),  # unknown order
        (11, 12, 1, 1, 1),  # order with a NULL total stays NULL
        (12, 13, 1, 1, -1),  # deleting a line with a NULL quantity poisons
        (13, 13, 3, 1, 1),  # dish without a price poisons
        (14, 11, 98, 2, -1),  # a line of a dish that left the menu stays
        (4, 10, 1, 6, 1),  # redelivered copy of change 4
    ]
    changes = [{"change_seq": s, "changed_at": when, "order_id": o, "dish_id": d, "quantity": q, "sign": g}
               for s, o, d, q, g in seq]
    random.Random(7).shuffle(changes)
    check_changes(spark, changes, lines, meal_orders, dishes)


def _random_seating(seed: int):
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1, 11, 0)
    tables = [(t, rng.choice([2, 4, 4, None, 6])) for t in range(1, 7)]
    bookings, holds = [], []
    for r in range(1, 40):
        start = base + dt.timedelta(minutes=15 * rng.randrange(0, 60))
        bookings.append((r, None, rng.choice([None, 1, 2, 4, 8, 14]), rng.choice([start, start, None]), "Etage"))
        for _ in range(rng.randrange(0, 3)):
            s = rng.choice([start, start, start + dt.timedelta(minutes=30), None])
            e = None if rng.random() < 0.15 else (s or start) + dt.timedelta(minutes=rng.choice([-15, 0, 45, 90, 200]))
            holds.append((r, rng.choice([1, 2, 3, 4, 5, 6, 7, None]), s, e))
    holds += holds[:3]
    bookings += bookings[:2]
    return tables, bookings, holds


def brute_free_seats(tables, bookings, holds):
    seats = dict(tables)
    out = []
    for rid, _, party, at, _ in bookings:
        if at is None:
            out.append((rid, at, party, None, True))
            continue
        busy = {t for r, t, s, e in holds
                if r != rid and t is not None and s is not None and s <= at and (e is None or at < e)}
        free = sum((seats[t] or 0) for t in seats if t not in busy)
        out.append((rid, at, party, free, party is None or party <= free))
    return collections.Counter(out)


def brute_overlaps(holds):
    rows = {(r, t, s, e) for r, t, s, e in holds if t is not None and s is not None and (e is None or e > s)}
    best = {}
    for r1, t1, s1, e1 in rows:
        for r2, t2, s2, e2 in rows:
            if t1 != t2 or r1 >= r2:
                continue
            if s1 < (e2 or dt.datetime.max) and s2 < (e1 or dt.datetime.max):
                key = (t1, r1, r2)
                best[key] = min(best.get(key, dt.datetime.max), max(s1, s2))
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_availability_and_overlaps_match_brute_force(spark, seed):
    tables, bookings, holds = _random_seating(seed)
    res = frame(spark, "reservation", bookings)
    ta = frame(spark, "table_assignment", holds)
    dining = frame(spark, "dining_table", tables)
    got = collections.Counter(
        (r.reservation_id, r.reserved_at, r.party_size, r.free_seats, r.admitted)
        for r in seating.admit_by_availability(res, ta, dining).collect()
    )
    assert got == brute_free_seats(tables, bookings, holds)
    pairs = {(r.table_id, r.first_reservation_id, r.second_reservation_id): r.overlap_start
             for r in seating.double_booked_tables(ta).collect()}
    assert pairs == brute_overlaps(holds)


def test_approximate_distinct_orders_within_five_percent(spark, data_root):
    data = f"{data_root}/sf0.01"
    from brasserie.sources import Tables

    t = Tables(spark, data)
    approx = {r.category: (r.order_lines, r.approx_distinct_orders) for r in
              reports.approx_category_order_count(t.meal_order, t.order_line, t.dish).collect()}
    exact = {}
    for category in approx:
        if category is None:
            continue
        row = reports.category_order_count(t.meal_order, t.order_line, t.dish, category).collect()[0]
        exact[category] = (row.order_lines, row.distinct_orders)
    assert exact
    for category, (lines, distinct) in exact.items():
        assert approx[category][0] == lines
        assert abs(approx[category][1] - distinct) <= 0.05 * distinct
