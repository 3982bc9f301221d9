"""The booking waitlist against trying every party at every moment, in one run and over restarts."""

from __future__ import annotations

import datetime as dt
import random

from brasserie.operators import waitlist
from brasserie.schema import BOOKING_INTAKE
from brasserie.streaming.booking_waitlist import run_booking_waitlist_stream
from tests.restaurant import frame

START = dt.datetime(2024, 3, 1, 9)


def invented_feed(n, seed):
    """Records as typed, made up for the test: some invalid, some late, most parties too many for the seats."""
    rng = random.Random(seed)
    for seq in range(n):
        received = START + dt.timedelta(hours=seq, minutes=-rng.choice([0, 0, 0, 300]))
        reserved = (received + dt.timedelta(days=rng.choice([-1, 1, 2, 4]))).replace(hour=rng.choice([12, 20, 20, 3]), minute=0)
        size = rng.choice(["1", "2", "4", " 6", "", "30", "-1", "deux"])
        yield seq, received, None, "Guest", size, reserved.strftime("%d-%m-%Y %H:%M"), "Etage"


def plain_outcomes(records, releases):
    """Everyone waiting is tried at every moment."""
    asks = []
    for seq, received, _, _, size, reserved, _ in records:
        reserved = dt.datetime.strptime(reserved, "%d-%m-%Y %H:%M")
        if reserved.hour in (12, 20) and size not in ("-1", "deux"):
            asks.append((seq, int(size or 0), received, reserved))
    free, waiting, outcome = 0, {}, {}
    for now in sorted({a[2] for a in asks} | {at for at, _ in releases}):
        free += sum(seats for at, seats in releases if at == now)
        waiting = {a: 0 for a in waiting if a[3] > now} | {a: 0 for a in asks if a[2] == now}
        for a in sorted(waiting):
            if a[1] <= free:
                free -= a[1]
                outcome[a[0]] = ("admitted" if a[2] == now else "waited", now)
                del waiting[a]
    return {a[0]: outcome.get(a[0], ("expired", max(a[2], a[3]))) for a in asks}


def test_same_in_one_run_and_over_restarts(spark, scratch):
    rng = random.Random(1)
    tables = frame(spark, "dining_table", [(1, 2), (2, 4), (3, None)])
    ends = [(START + dt.timedelta(hours=rng.randrange(-20, 260)), rng.choice([1, 2, 3, 9])) for _ in range(70)]
    held = frame(spark, "table_assignment", [(i, table, None, at) for i, (at, table) in enumerate(ends)] + [(99, 2, None, None)])
    records = list(invented_feed(240, 2))
    want = plain_outcomes(records, [(at, {1: 2, 2: 4}.get(table, 0)) for at, table in ends])
    assert {status for status, _ in want.values()} == {"admitted", "waited", "expired"}
    for name, parts in (("once", 1), ("restarted", 4)):
        for i in range(parts):
            part = records[i * 240 // parts : (i + 1) * 240 // parts]
            spark.createDataFrame(part, BOOKING_INTAKE).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}/feed")
            got = run_booking_waitlist_stream(
                spark, f"{scratch}/{name}/feed", held, tables, f"{scratch}/{name}/out", lateness=dt.timedelta(hours=6)
            ).collect()
        assert {r.arrival_seq: (r.status, r.decided_at) for r in got} == want and len(got) == len(want)


def test_any_number_of_stretches_gives_the_same_outcomes(spark):
    """No task settles more than a stretch and the parties that wait."""
    rng = random.Random(3)

    def hour(h):
        return START + dt.timedelta(hours=h)

    asks = [(i, rng.choice([1, 2, 4, 30]), hour(i // 3), hour(i // 3 + rng.choice([0, 5, 40])), "asks") for i in range(300)]
    bookings = spark.createDataFrame(asks, "arrival_seq long, party_size int, received_at timestamp_ntz, reserved_at timestamp_ntz, status string")
    bookings = bookings.selectExpr("*", "cast(null as timestamp_ntz) decided_at", "cast(null as long) seats")
    releases = spark.createDataFrame([(hour(rng.randrange(120)), rng.choice([2, 4, 9])) for _ in range(60)], "at timestamp_ntz, seats int")

    def outcomes(rows):
        return sorted((r.arrival_seq, r.status, r.decided_at) for r in rows.collect() if r.arrival_seq is not None)

    whole = waitlist.settle_waitlist(bookings, releases)
    parts = waitlist.settle_waitlist(bookings, releases, rows_per_stretch=40)
    assert outcomes(parts) == outcomes(whole) and len(outcomes(whole)) == 300
    assert {status for _, status, _ in outcomes(whole)} == {"admitted", "waited", "expired"}
    files = {f.rsplit("/", 2)[1] for f in parts.inputFiles() if "stretch=" in f}
    assert len(files) > 5


def test_free_seats_stay_when_no_time_passes(spark):
    free = spark.createDataFrame([(None, None, START, None, "free", None, 7)], waitlist.ROWS)
    none = spark.createDataFrame([], "at timestamp_ntz, seats int")
    assert [r.seats for r in waitlist.settle_waitlist(free, none, START.isoformat()).collect()] == [7]
