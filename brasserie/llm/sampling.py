"""Bounded samples of tables of any size, drawn by hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def early_draw(draw: Column, wanted: int, rows: Column | int) -> Column:
    """Whether a 64-bit hash is among the smallest: about twice ``wanted`` of so many ``rows`` pass, or all if there are few.

    The ``wanted`` smallest can then be ranked among these alone, so what one
    task ranks does not grow with the table.
    """
    return draw / F.lit(2.0**64) + 0.5 <= F.lit(2.0 * wanted + 50) / rows
