"""How much of its service time each dining table is held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000  # microseconds
_OPENINGS = (11, 19)  # lunch and dinner each last four hours
_SERVICE = 4


def _service_time(t: Column) -> Column:
    """Microseconds of service from the start of 1970 until the wall-clock time ``t``."""
    minutes = (F.hour(t) * 60 + F.minute(t)).cast("bigint")
    of_day = minutes * (_HOUR // 60) + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    today = [F.greatest(F.lit(0), F.least(F.lit(_SERVICE * _HOUR), of_day - opening * _HOUR)) for opening in _OPENINGS]
    return F.unix_date(F.to_date(t)).cast("bigint") * (len(_OPENINGS) * _SERVICE * _HOUR) + today[0] + today[1]


def _uncovered(holds: DataFrame) -> DataFrame:
    """Cut holds (table_id, begins, ends) so that those of one table no longer overlap.

    Each hold keeps the part after the latest end of all earlier ones. Holds
    are compared within the day they begin on; what earlier days carry over
    comes from one row for each table and day, so a table with very many
    holds is not sorted in one task.
    """
    holds = holds.withColumn("day", F.to_date("begins"))
    days = holds.groupBy("table_id", "day").agg(F.max("ends").alias("last"))
    before = Window.partitionBy("table_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("table_id", "day", F.max("last").over(before).alias("carried"))
    earlier = Window.partitionBy("table_id", "day").orderBy("begins", "ends").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("carried", F.max("ends").over(earlier))  # greatest skips NULL
    return (
        holds.join(carried, ["table_id", "day"])
        .select("table_id", F.greatest("begins", covered).alias("begins"), "ends")
        .where(F.col("begins") < F.col("ends"))
    )


def table_utilisation(dining_table: DataFrame, table_assignment: DataFrame) -> DataFrame:
    """Share of each month's service hours in which each table was held.

    Months in which an assignment starts are reported. Overlapping
    assignments of a table count once; one never closed holds its table to
    the end of the last reported month. Assignments without a start, ending
    before they start, or of unknown tables are left out.
    """
    ended = F.col("ended_at")
    counted = table_assignment.where(F.col("started_at").isNotNull() & (ended.isNull() | (ended > F.col("started_at"))))
    counted = counted.join(dining_table, "table_id", "left_semi")
    month = F.trunc("started_at", "month")
    months = counted.agg(F.collect_set(month)).scalar()  # as long as the calendar
    horizon = F.add_months(counted.agg(F.max(month)).scalar(), 1).cast("timestamp_ntz")
    holds = counted.select(
        "table_id", F.col("started_at").alias("begins"), F.least(F.coalesce(ended, horizon), horizon).alias("ends")
    ).distinct()

    pieces = _uncovered(holds).select(
        "*",
        F.explode(
            F.sequence(F.trunc("begins", "month"), F.trunc("ends", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    opens = F.greatest("begins", F.col("month").cast("timestamp_ntz"))
    closes = F.least("ends", F.add_months("month", 1).cast("timestamp_ntz"))
    held = pieces.groupBy("table_id", "month").agg(F.sum(_service_time(closes) - _service_time(opens)).alias("held"))
    service_hours = (len(_OPENINGS) * _SERVICE * F.dayofmonth(F.last_day("month"))).cast("bigint")
    held_hours = F.coalesce(F.col("held"), F.lit(0)) / _HOUR
    return (
        dining_table.select("table_id", F.explode(months).alias("month"))
        .join(held, ["table_id", "month"], "left")
        .select(
            "table_id",
            "month",
            service_hours.alias("service_hours"),
            held_hours.alias("held_hours"),
            (held_hours / service_hours).alias("utilisation"),
        )
    )


TABLE_UTILISATION_SQL = """
WITH counted AS (
    SELECT DISTINCT table_id, started_at, COALESCE(ended_at, TIMESTAMP '9999-01-01') AS ended_at
    FROM table_assignment
    WHERE table_id IN (SELECT table_id FROM dining_table)
      AND started_at IS NOT NULL AND (ended_at IS NULL OR ended_at > started_at)
), month AS (
    SELECT DISTINCT date_trunc('month', started_at)::DATE AS month FROM counted
), service AS (
    SELECT month, d + h * INTERVAL 1 HOUR AS opens, d + (h + 4) * INTERVAL 1 HOUR AS closes
    FROM month, generate_series(month::TIMESTAMP, month + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY) s(d),
         (VALUES (11), (19)) v(h)
), part AS (
    SELECT table_id, month, opens, GREATEST(started_at, opens) AS a, LEAST(ended_at, closes) AS b
    FROM counted JOIN service ON started_at < closes AND ended_at > opens
), fresh AS (
    SELECT table_id, month, b, GREATEST(a, MAX(b) OVER (
        PARTITION BY table_id, opens ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS a
    FROM part
), held AS (
    SELECT table_id, month, SUM(GREATEST(epoch_us(b) - epoch_us(a), 0)) / 3.6e9 AS hours FROM fresh GROUP BY ALL
)
SELECT table_id, month, 8 * day(last_day(month)) AS service_hours, COALESCE(hours, 0)::DOUBLE AS held_hours,
       COALESCE(hours, 0)::DOUBLE / (8 * day(last_day(month))) AS utilisation
FROM dining_table CROSS JOIN month LEFT JOIN held USING (table_id, month)
"""
