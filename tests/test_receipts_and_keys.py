"""Itemised bills and discovered keys against plain Python over the sample tables."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

import pytest

from brasserie.operators import key_discovery, receipts
from brasserie.plans import jobs
from brasserie.schema import STORED_TABLES
from brasserie.sources import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    t = Tables(spark, path)
    return {name: t[name] for name in STORED_TABLES}


def plain_bills(t):
    menu = {d.dish_id: d for d in t["dish"]}
    orders = {o.order_id for o in t["meal_order"]}

    def grouped(rows, key):
        found = defaultdict(list)
        for r in rows:
            found[r[key]].append(r)
        return found

    lines, services, tables = grouped(t["order_line"], "order_id"), grouped(t["order_service"], "order_id"), grouped(t["table_assignment"], "reservation_id")
    links, bookings = grouped(t["reservation_order"], "reservation_id"), grouped(t["reservation"], "reservation_id")
    for booking, rows in bookings.items():
        own = {r.order_id for r in links.get(booking, []) if r.order_id in orders}
        if not own:
            continue
        eaten = defaultdict(list)
        for line in (x for o in own for x in lines.get(o, [])):
            if line.dish_id in menu:
                eaten[line.dish_id].append(line.quantity)
        dishes = []
        for dish, quantities in sorted(eaten.items()):
            n = None if None in quantities else sum(quantities)
            dishes.append((dish, menu[dish].dish_name, n, None if n is None or menu[dish].price is None else n * menu[dish].price))
        amounts = [d[3] for d in dishes]
        served = [s for o in own for s in services.get(o, [])]
        same = lambda values: values.pop() if len(values) == 1 else None
        yield (
            booking, same({r.guest_name for r in rows}), same({r.reserved_at for r in rows}), tuple(dishes),
            None if None in amounts else sum(amounts), sum(s.tip or 0 for s in served),
            tuple(sorted({s.employee_id for s in served})), tuple(sorted({a.table_id for a in tables.get(booking, [])} - {None})),
        )


def test_bills(tables):
    names = ("reservation", "reservation_order", "meal_order", "order_line", "dish", "order_service", "table_assignment")
    got = receipts.booking_receipts(*(tables[n] for n in names)).collect()
    plain = {n: tables[n].distinct().collect() for n in names}
    as_tuple = lambda r: (*r[:3], tuple(tuple(d) for d in r.dishes), r.total, r.tips, tuple(r.served_by), tuple(r.table_ids))
    assert {r.reservation_id: as_tuple(r) for r in got} == {b[0]: b for b in plain_bills(plain)}
    assert all(list(d.asDict()) == ["dish_id", "dish_name", "quantity", "amount"] for r in got for d in r.dishes)
    assert len(got) == len({r.reservation_id for r in got}) > 0


def plain_keys(columns, rows, near):
    found = []
    for size in range(1, len(columns) + 1 if rows else 1):
        for s in combinations(range(len(columns)), size):
            if not any(set(k) <= set(s) for k, _ in found):
                values = {tuple(r[i] for i in s) for r in rows}
                missing = len(rows) - sum(None not in v for v in values)
                if missing <= near * len(rows):
                    found.append((s, missing))
    return {(",".join(columns[i] for i in s), len(rows), n) for s, n in found}


@pytest.mark.parametrize("name", ["order_line", "employee"])
def test_keys(spark, tables, scratch, name):
    rows = {tuple(r) for r in tables[name].collect()}
    got = jobs.run_key_discovery({name: tables[name]}, scratch).collect()
    assert {tuple(r)[1:] for r in got} == plain_keys(tables[name].columns, rows, 0.01)
    for r in got:
        if r.exceptions:
            broken = spark.read.parquet(f"{scratch}/{name}/{r.column_set.replace(',', '-')}")
            assert r.exceptions <= broken.count() <= 2 * r.exceptions


def test_no_rows_have_no_key(tables):
    assert key_discovery.find_keys(tables["dish"].limit(0)) == []
