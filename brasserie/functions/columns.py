"""Business predicates and NULL-aware aggregates as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brasserie.schema import COURSE_ORDER, DINNER_HOURS, LUNCH_HOURS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_hours(ts: Column | str, hours: tuple[int, int]) -> Column:
    """The hour of day of ``ts`` lies in the inclusive range ``hours``; NULL for a NULL time."""
    return F.hour(_col(ts)).between(hours[0], hours[1])


def lunch_hour(ts: Column | str) -> Column:
    return in_hours(ts, LUNCH_HOURS)


def dinner_hour(ts: Column | str) -> Column:
    return in_hours(ts, DINNER_HOURS)


def service_hours(ts: Column | str) -> Column:
    """Booked at lunch or dinner; NULL when the time is NULL."""
    return lunch_hour(ts) | dinner_hour(ts)


def hour_text(ts: Column | str) -> Column:
    """Two-digit hour of day, '00' to '23'; NULL for a NULL time."""
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


def course_rank(category: Column | str) -> Column:
    """1 for starters, 2 mains, 3 drinks, 4 desserts; NULL for any other value."""
    cat = _col(category)
    rank = None
    for position, name in enumerate(COURSE_ORDER, start=1):
        rank = F.when(cat == name, F.lit(position)) if rank is None else rank.when(cat == name, F.lit(position))
    return rank.cast("int")


def money_product(price: Column | str, quantity: Column | str) -> Column:
    """Exact decimal price times an integer quantity; NULL when either side is NULL."""
    return _col(price) * _col(quantity).cast("decimal(18,0)")


def strict_sum(value: Column | str) -> Column:
    """Sum that is NULL as soon as one input is NULL, as stored running totals behave.

    Spark's ``sum`` skips NULLs; here one NULL poisons the group.
    """
    v = _col(value)
    return F.when(F.count(F.lit(1)) == F.count(v), F.sum(v))
