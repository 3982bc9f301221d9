"""Parsing of raw, as-typed text fields.

Raw records arrive as text. Empty text means a missing value. A value that
is present but cannot be read becomes NULL and is flagged by the caller,
because NULL would otherwise pass every check. Parsing never raises, so one
bad record cannot fail a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_INT = r"\A[+-]?[0-9]+\z"
# dd-MM-yyyy HH:mm, exactly: two-digit day, month, hour and minute, four-digit year.
_BOOKING_TIME = r"\A([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"


def blank_to_null(text: Column) -> Column:
    """Empty text is a missing value."""
    return F.when(text != "", text)


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def parse_whole_int(text: Column) -> Column:
    """Integer value of ``text`` after outer blanks are removed; NULL unless it is a whole int."""
    stripped = strip_blanks(text)
    return F.when(stripped.rlike(_WHOLE_INT), stripped.try_cast("int"))


def parse_booking_time(text: Column) -> Column:
    """Wall-clock time of ``text`` written exactly as dd-MM-yyyy HH:mm; NULL when not a real time."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, _BOOKING_TIME, i).try_cast("int")

    return F.when(
        text.rlike(_BOOKING_TIME),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0)),
    )
