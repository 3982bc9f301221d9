"""Column expressions shared by the operators: business predicates, NULL-aware
aggregates and text parsing. All are built from Spark's JVM functions, so they
stay inside whole-stage code generation."""

from brasserie.functions.columns import (
    course_rank,
    dinner_hour,
    hour_text,
    in_hours,
    lunch_hour,
    money_product,
    service_hours,
    strict_sum,
)
from brasserie.functions.parsing import blank_to_null, parse_booking_time, parse_whole_int

__all__ = [
    "blank_to_null",
    "course_rank",
    "dinner_hour",
    "hour_text",
    "in_hours",
    "lunch_hour",
    "money_product",
    "parse_booking_time",
    "parse_whole_int",
    "service_hours",
    "strict_sum",
]
