"""Named SQL views over the stored tables and the eleven standing reports.

Views are replaceable temporary views: SQL can query and compose them, and
Catalyst inlines each one into the plan of the statement that reads it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.operators import reports
from brasserie.schema import STORED_TABLES
from brasserie.sources.tables import Tables

# Employees that get a personal tips view and a personal record view.
STAFF_VIEW_IDS = (1, 2, 3)


def report_views(t: Tables) -> dict[str, DataFrame]:
    """The eleven standing reports by view name."""
    views = {
        "dish_popularity": reports.dish_popularity(t.order_line, t.dish),
        "total_revenue": reports.total_revenue(t.meal_order),
        "profit_after_payroll": reports.profit_after_payroll(t.meal_order, t.employee),
        "sector_popularity": reports.sector_popularity(t.reservation),
        "average_party_size": reports.average_party_size(t.reservation),
    }
    for employee_id in STAFF_VIEW_IDS:
        views[f"employee_tips_{employee_id}"] = reports.employee_tips(t.employee, t.order_service, employee_id)
        views[f"employee_detail_{employee_id}"] = reports.employee_detail(t.employee, employee_id)
    return views


def publish_views(spark: SparkSession, t: Tables) -> list[str]:
    """Register the stored tables and the reports as temporary views; return the report view names."""
    for name in STORED_TABLES:
        t[name].createOrReplaceTempView(name)
    views = report_views(t)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows in each published view, read back through SQL."""
    parts = [spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}") for name in names]
    return reduce(DataFrame.unionByName, parts).withColumn("row_count", F.col("row_count").cast("bigint"))
