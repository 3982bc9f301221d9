"""Guests under several spellings against a comparison of all names, and guests of a period against exact counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from brasserie.operators import guests
from brasserie.plans import jobs
from brasserie.sources import Tables
from tests.restaurant import frame


def one_letter_off(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_spellings(keys, rows, ratio):
    """``keys`` has the key of each name."""
    booked = defaultdict(set)
    for booking, name in rows:
        if keys.get(name):
            booked[keys[name]].add(booking)
    n = {k: len(v) for k, v in booked.items()}

    def guest(key):
        right = [(-n[o], o) for o in n if n[o] >= ratio * n[key] and one_letter_off(o, key)]
        return guest(min(right)[1]) if right else key

    every = defaultdict(set)
    for key in n:
        every[guest(key)] |= booked[key]
    return {(name, guest(keys[name]), len(every[guest(keys[name])])) for name in {name for _, name in rows} if keys.get(name)}


def test_spellings_of_invented_guests(spark):
    rng = random.Random(6)
    names = {" José Weiß 🎂": "joseweiss", "JOSE WEISS": "joseweiss", "Jose Weis": "joseweis", "Jos Weis": "josweis", "Ana": "ana", "Anna": "anna",
             "Anne": "anne", "Ann": "ann", "Bnna": "bnna", "Élodie": "elodie", "elodei": "elodei", "O'Neil-Ω": "oneilω", "漢字": "漢字", "漢": "漢", "123": None, "": None}
    weights = [200, 100, 30, 2, 1, 300, 25, 2, 2, 40, 3, 5, 40, 2, 3, 3]
    rows = [(rng.randrange(5000), name) for name in rng.choices(list(names), weights, k=1500)] + [(1, None), (2, "Jos Weis"), (2, "Jos Weis")]
    table = frame(spark, "reservation", [(i, name, 2, None, None) for i, name in rows])
    for ratio in (3, 10):
        got = {tuple(r) for r in guests.guest_spellings(table, ratio).collect()}
        assert got == plain_spellings(names, rows, ratio) and any(name.lower() != guest for name, guest, _ in got)


def test_guests_of_every_period_within_five_percent(spark, small_dir, scratch):
    table = Tables(spark, small_dir).reservation
    seen = defaultdict(set)
    for r in table.where("guest_name IS NOT NULL AND reserved_at IS NOT NULL").collect():
        seen[r.reserved_at.date().replace(day=1)].add(r.guest_name)
    got = {(r.first_month, r.last_month): r.guests for r in jobs.run_guests_by_period(table, scratch).collect()}
    exact = {(a, b): len(set().union(*(seen[m] for m in seen if a <= m <= b))) for a in seen for b in seen if a <= b}
    assert got.keys() == exact.keys() and all(abs(got[p] - n) <= 0.05 * n for p, n in exact.items())
    summaries = spark.read.parquet(f"{scratch}/daily_guests")
    week = table.where("guest_name IS NOT NULL AND to_date(reserved_at) BETWEEN '2024-05-01' AND '2024-05-07'")
    assert abs(guests.guests_between(summaries, "2024-05-01", "2024-05-07").first().guests - week.select("guest_name").distinct().count()) < 1
    assert guests.guests_between(summaries, "1999-01-01", "1999-02-01").first().guests == 0


def test_months_without_guests_begin_no_period(spark):
    rows = [(i, "Ada", 2, dt.datetime(2024, month, 3), None) for i, month in enumerate([1, 4, 4])]
    found = guests.guests_by_period(guests.daily_guest_summaries(frame(spark, "reservation", rows))).collect()
    assert sorted((r.first_month.month, r.last_month.month, round(r.guests)) for r in found) == [(1, 1, 1), (1, 4, 1), (4, 4, 1)]
