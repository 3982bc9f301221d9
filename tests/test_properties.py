"""Properties of the write-time rules on generated inputs."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brasserie.__main__ import main
from brasserie.operators import bookings, orders
from brasserie.schema import BOOKING_INTAKE
from tests.restaurant import frame, frames

_lines = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 10), st.integers(1, 9)), min_size=1, max_size=12, unique_by=lambda x: x[:2]
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(new=_lines)
def test_adding_then_removing_lines_restores_totals(spark, new):
    t = frames(spark)
    fresh = [(o, d, q) for o, d, q in new if (o, d) not in {(r.order_id, r.dish_id) for r in t["order_line"].collect()}]
    if not fresh:
        return
    added_lines = frame(spark, "order_line", fresh)
    after_add = orders.order_totals_add(t["meal_order"], added_lines, t["dish"])
    with_lines = t["order_line"].unionByName(added_lines)
    keys = added_lines.select("order_id", "dish_id")
    restored, remaining = orders.order_totals_remove(after_add, with_lines, keys, t["dish"])
    assert {r.order_id: r.total for r in restored.collect()} == {
        r.order_id: r.total for r in t["meal_order"].collect()
    }
    assert remaining.count() == t["order_line"].count()


_records = st.lists(
    st.tuples(
        st.sampled_from(["Ana", "", None, "B" * 21]),
        st.sampled_from(["2", " 4", "0", "deux", "", "40"]),
        st.sampled_from(["05-01-2023 12:00", "05-01-2023 6:00", "31-02-2023 12:00", "", None]),
        st.sampled_from(["Etage", "Terrasse", "", None]),
    ),
    min_size=1,
    max_size=15,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=_records)
def test_intake_accounts_for_every_record(spark, records):
    t = frames(spark)
    raw = spark.createDataFrame(
        [(i, dt.datetime(2023, 1, 1), None, *r) for i, r in enumerate(records, start=1)], BOOKING_INTAKE
    )
    out = bookings.intake_bookings(raw, t["reservation"], t["table_assignment"], t["dining_table"]).collect()
    assert sorted(r.arrival_seq for r in out) == list(range(1, len(records) + 1))
    accepted = sorted(r.reservation_id for r in out if r.accepted)
    assert accepted == list(range(7, 7 + len(accepted)))
    assert all((r.reservation_id is None) == (not r.accepted) for r in out)
    assert all(list(r.reasons) == sorted(r.reasons) and bool(r.reasons) != r.accepted for r in out)


def test_command_line_lists_every_runnable():
    buf = io.StringIO()
    with redirect_stdout(buf):
        assert main(["list"]) == 0
    names = buf.getvalue().split()
    assert {"dish_popularity", "booking_intake_batch", "constraint_report", "double_booked_tables"} <= set(names)
