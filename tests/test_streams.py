"""Streams over feeds landing in several files, stopped and restarted,
against the batch form of the same rules."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import random
import shutil

import pyarrow.parquet as pq

from brasserie.operators import bookings
from brasserie.plans import jobs
from brasserie.schema import LINE_CHANGE
from brasserie.sources import Tables
from brasserie.sources.sinks import commit_batch, read_committed
from brasserie.streaming.booking_intake import run_booking_intake_stream
from brasserie.streaming.dish_popularity import run_dish_popularity_stream
from brasserie.streaming.feeds import publish_latest, read_latest
from brasserie.streaming.hourly_order_flow import CLOSED, CORRECTION, flow, run_hourly_order_flow
from brasserie.streaming.order_totals import run_order_totals_stream
from brasserie.operators.reports import dish_popularity
from tests.restaurant import at, frame, frames


def _land(source: str, key: str, folder: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files by ranges of ``key`` (the feed's order)."""
    table = pq.read_table(source)
    table = table.sort_by(key)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def _staged(scratch: str, source: str, key: str, parts: int = 3):
    import os

    all_parts = f"{scratch}/all"
    os.makedirs(all_parts)
    files = _land(source, key, all_parts, parts)
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    return files, feed


_landed = [0]


def _move_in(path: str, feed: str) -> None:
    """Land a file in the feed; files land in order, with increasing modification times."""
    import os
    import shutil
    import time

    target = shutil.copy(path, feed)
    _landed[0] += 1
    stamp = time.time() + _landed[0]
    os.utime(target, (stamp, stamp))


def _counter(rows, columns):
    def norm(v):
        if isinstance(v, decimal.Decimal):
            return v.quantize(decimal.Decimal("0.01"))
        if isinstance(v, list):
            return tuple(v)
        return v

    return collections.Counter(tuple(norm(r[c]) for c in columns) for r in rows)


def test_order_totals_stream_restart_equals_batch(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    files, feed = _staged(scratch, f"{small_dir}/line_change.parquet", "change_seq")
    out = f"{scratch}/out"
    _move_in(files[0], feed)
    _move_in(files[1], feed)
    run_order_totals_stream(spark, feed, t.meal_order, t.dish, out, max_files_per_trigger=1, merge_every=2)
    _move_in(files[2], feed)
    # A redelivered file: every change in it was already counted.
    import shutil

    shutil.copy(files[0], f"{feed}/again.parquet")
    streamed = run_order_totals_stream(spark, feed, t.meal_order, t.dish, out, max_files_per_trigger=1, merge_every=2)

    batch_out = f"{scratch}/batch"
    batch = run_order_totals_stream(spark, f"{small_dir}/line_change.parquet", t.meal_order, t.dish, batch_out)
    assert _counter(streamed.collect(), ["order_id", "total"]) == _counter(batch.collect(), ["order_id", "total"])


def test_dish_popularity_stream_restart(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    files, feed = _staged(scratch, f"{small_dir}/line_change.parquet", "change_seq")
    out = f"{scratch}/out"
    _move_in(files[0], feed)
    first = run_dish_popularity_stream(spark, feed, t.order_line, t.dish, out)
    assert first.count() > 0
    _move_in(files[1], feed)
    _move_in(files[2], feed)
    streamed = run_dish_popularity_stream(spark, feed, t.order_line, t.dish, out, max_files_per_trigger=1)
    once = run_dish_popularity_stream(spark, f"{small_dir}/line_change.parquet", t.order_line, t.dish, f"{scratch}/b")
    cols = ["dish_name", "total_quantity"]
    assert _counter(streamed.collect(), cols) == _counter(once.collect(), cols)
    base = {r.dish_name: r.total_quantity for r in dish_popularity(t.order_line, t.dish).collect()}
    assert base != {r.dish_name: r.total_quantity for r in once.collect()}


def test_merged_batches_hold_the_latest_row_of_every_key(spark, scratch):
    rng, want = random.Random(8), {}
    for batch in range(8):
        rows = {rng.choice(["soup", "stew", None, "tart", "rice", "plum"]): rng.randrange(99) for _ in range(2)}
        want |= rows
        published = spark.createDataFrame(list(rows.items()), "dish_name string, n long")
        publish_latest(published, scratch, ["dish_name"], batch, merge_every=3)
        if batch % 3 == 0:
            publish_latest(published, scratch, ["dish_name"], batch, merge_every=3)  # replayed
        assert dict(read_latest(spark, scratch, published.schema, ["dish_name"], 3).collect()) == want
    assert read_latest(spark, f"{scratch}/none", published.schema, ["dish_name"], 3).isEmpty()
    files = read_latest(spark, scratch, published.schema, ["dish_name"], 3).inputFiles()
    assert len({f.split("attempt=")[1].split("/")[0] for f in files if "attempt=" in f}) == 2  # of eight batches


def test_booking_intake_stream_equals_batch(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    files, feed = _staged(scratch, f"{small_dir}/booking_intake.parquet", "arrival_seq", parts=4)
    out = f"{scratch}/out"
    _move_in(files[0], feed)
    _move_in(files[1], feed)
    run_booking_intake_stream(spark, feed, t.reservation, t.table_assignment, t.dining_table, out, 1)
    _move_in(files[2], feed)
    _move_in(files[3], feed)
    streamed = run_booking_intake_stream(spark, feed, t.reservation, t.table_assignment, t.dining_table, out, 1)

    batch = bookings.intake_bookings(t.booking_intake, t.reservation, t.table_assignment, t.dining_table)
    cols = bookings.RESULT_COLUMNS
    got = _counter(streamed.collect(), cols)
    assert got == _counter(batch.collect(), cols)
    assert sum(got.values()) == pq.read_metadata(f"{small_dir}/booking_intake.parquet").num_rows
    accepted = sorted(r.reservation_id for r in streamed.where("accepted").collect())
    start = t.reservation.agg({"reservation_id": "max"}).collect()[0][0]
    assert accepted == list(range(start + 1, start + 1 + len(accepted)))


def test_booking_intake_rerun_appends_nothing(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    run = lambda: jobs.run_booking_intake(t.booking_intake, t.reservation, t.table_assignment, t.dining_table, scratch)
    before = _counter(run().collect(), bookings.RESULT_COLUMNS)
    assert _counter(run().collect(), bookings.RESULT_COLUMNS) == before
    assert jobs.booking_results(spark, scratch).count() == sum(before.values()) > 0


def test_assignment_intake_rerun_appends_nothing(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    run = lambda: jobs.run_assignment_intake(t.table_assignment, t.reservation, t.dining_table, scratch)
    before = run().count()
    assert run().count() == before > 0


def test_a_stored_booking_and_table_are_not_taken_again(spark, scratch):
    t = frames(spark)
    send = lambda *rows: jobs.run_assignment_intake(frame(spark, "table_assignment", rows), t["reservation"], t["dining_table"], scratch).collect()
    assert [r.reasons for r in send((1, 1, None, at("05-04", "13:00")))] == [[]]
    later = send((1, 1, None, at("05-04", "14:00")), (1, 2, None, at("05-04", "14:00")))
    assert {r.table_id: r.reasons for r in later} == {1: ["duplicate_key"], 2: []}


def test_closed_hours_never_change(spark, small_dir, scratch):
    files, feed = _staged(scratch, f"{small_dir}/line_change.parquet", "change_seq", 4)
    late, *files = files
    again = shutil.copy(files[0], f"{scratch}/again.parquet")
    published = {}
    for path in (*files, again, late):  # one file comes twice, and the oldest changes last
        _move_in(path, feed)
        rows = run_hourly_order_flow(spark, feed, f"{scratch}/out", max_files_per_trigger=1).collect()
        closed = flow(spark, f"{scratch}/out", CLOSED).drop("committed_at").collect()
        now = {r.hour: tuple(r) for r in closed}
        assert len(closed) == len(now) and published.items() <= now.items()
        published = now
    assert published and flow(spark, f"{scratch}/out", CORRECTION).count() > 0
    at_once = run_hourly_order_flow(spark, f"{small_dir}/line_change.parquet", f"{scratch}/once").collect()
    assert sorted(rows) == sorted(at_once)


def test_a_broken_off_batch_is_replaced(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "n int")
    rows.where("n = 2").write.parquet(f"{scratch}/rows/attempt=broken")  # written, but never committed
    for _ in range(2):
        commit_batch(rows, scratch, "7")
    assert sorted(r.n for r in read_committed(spark, scratch, rows.schema).collect()) == [1, 2]


def test_stored_totals_may_change_between_runs(spark, scratch):
    change = lambda seq, quantity: (seq, dt.datetime(2024, 5, 4), 1, 1, quantity, 1)
    dish = frame(spark, "dish", [(1, "dish-1", decimal.Decimal("1"), "entree")])
    for seq, quantity, stored, total in [(1, 5, 10, 15), (2, 7, 20, 32)]:
        spark.createDataFrame([change(seq, quantity)], LINE_CHANGE).write.mode("append").parquet(f"{scratch}/feed")
        order = frame(spark, "meal_order", [(1, None, decimal.Decimal(stored))])
        rows = run_order_totals_stream(spark, f"{scratch}/feed", order, dish, f"{scratch}/out").collect()
        assert [tuple(r) for r in rows] == [(1, total)]
