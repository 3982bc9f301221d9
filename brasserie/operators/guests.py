"""Guests: the same person under several spellings, and how many came in any period."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasserie.sources.sinks import cut_lineage

# ---------------------------------------------------------------- spellings


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Letters of a name without accents, in lower case; ' José Weiß 🎂' gives joseweiss."""

    def key(name: str | None) -> str | None:
        letters = (c for c in unicodedata.normalize("NFD", name or "") if unicodedata.category(c)[0] == "L")
        return "".join(letters).upper().lower() or None

    return names.map(key, na_action="ignore")


def _with_one_letter_less(key: Column) -> Column:
    """The key and every form of it that lacks one letter. Keys one edit apart share one of these."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(key)), lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key))))
    return F.array_distinct(F.concat(F.array(key), shorter))


def misspelled_keys(keys: DataFrame, ratio: int) -> DataFrame:
    """(key, guest): each misspelled key of ``keys`` (key, bookings) and the right one.

    A key is a misspelling of another that is one letter off and has at least
    ``ratio`` times its bookings. Only keys that share a form with a letter
    less are compared; a form has few such keys, as each is one letter more.
    """
    forms = keys.select("key", "bookings", F.explode(_with_one_letter_less(F.col("key"))).alias("form"))
    right = forms.where(F.col("bookings") >= ratio).select(F.col("key").alias("guest"), F.col("bookings").alias("more"), "form")
    near = forms.join(right, "form").where((F.col("more") >= ratio * F.col("bookings")) & (F.levenshtein("key", "guest") == 1))
    best = near.groupBy("key").agg(F.min(F.struct(-F.col("more"), "guest")).alias("best")).select("key", "best.guest")
    best = cut_lineage(best)
    # Bookings grow by the ratio with every step, so chains are short; each pass doubles the steps taken.
    most = keys.agg(F.max("bookings")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(math.log(most, ratio), 1))) + 1):
        further = best.select(F.col("key").alias("guest"), F.col("guest").alias("further"))
        best = best.join(further, "guest", "left").select("key", F.coalesce("further", "guest").alias("guest"))
    return best


def guest_spellings(reservation: DataFrame, ratio: int = 10) -> DataFrame:
    """Every guest name as stored, the guest it stands for, and the bookings of that guest under all names.

    Names without a letter are left out; repeated rows change nothing.
    """
    names = reservation.select("guest_name").distinct().withColumn("key", name_key("guest_name")).where("key IS NOT NULL")
    names = cut_lineage(names)
    booked = cut_lineage(reservation.join(names, "guest_name").select("key", "reservation_id").distinct())
    keys = booked.groupBy("key").agg(F.count(F.lit(1)).alias("bookings"))
    guest = misspelled_keys(cut_lineage(keys), ratio)
    known = lambda df: df.join(guest, "key", "left").withColumn("guest", F.coalesce("guest", "key"))
    bookings = known(booked).select("guest", "reservation_id").distinct().groupBy("guest").agg(F.count(F.lit(1)).alias("guest_bookings"))
    return known(names).join(bookings, "guest").select("guest_name", "guest", "guest_bookings")


# ---------------------------------------------------------------- periods

# 2 ** 14 counters: a standard error of 0.8 % for any number of guests.
_PRECISION = 14


def daily_guest_summaries(reservation: DataFrame) -> DataFrame:
    """(day, guests): a sketch of each day's guest names, a few kilobytes however many came."""
    named = reservation.where(F.col("guest_name").isNotNull() & F.col("reserved_at").isNotNull())
    return named.groupBy(F.to_date("reserved_at").alias("day")).agg(F.hll_sketch_agg("guest_name", F.lit(_PRECISION)).alias("guests"))


def guests_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Number of different guests from ``first_day`` to ``last_day``, both included, from daily summaries alone."""
    days = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("guests")), F.lit(0)).cast("double").alias("guests"))


def guests_by_period(summaries: DataFrame) -> DataFrame:
    """Different guests from each month to each later one, from daily summaries; only months with guests begin or end a period."""
    months = summaries.groupBy(F.trunc("day", "month").alias("last_month")).agg(F.hll_union_agg("guests").alias("guests"))
    first = months.agg(F.min("last_month")).scalar()
    month = F.expr("INTERVAL 1 MONTH")
    begun = months.withColumn("first_month", F.explode(F.sequence(first, F.col("last_month"), month)))
    begun = begun.join(months.select(F.col("last_month").alias("first_month")), "first_month", "left_semi")
    so_far = Window.partitionBy("first_month").orderBy("last_month")
    return begun.select("first_month", "last_month", F.hll_sketch_estimate(F.hll_union_agg("guests").over(so_far)).cast("double").alias("guests"))
