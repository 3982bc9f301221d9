"""Per-principal extracts of staff data, driven by an access list.

Each principal may read some employees' rows of a resource (tips or staff
records); a grant with a NULL employee id covers every row. Instead of one
view per employee, one job builds every principal's extract. It filters data
for delivery and is not a security boundary.

Row grants are an equi-join on ``employee_id``. A whole-resource grant pairs
its principal with every row, which is inherent in the output; rows and
principals meet on a salt, so the pairs are spread over many tasks for any
number of principals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALTS = 256


def entitled_rows(df: DataFrame, access_grant: DataFrame, resource: str, carry: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` (keyed by ``employee_id``) each principal may read, with ``principal`` first.

    Repeated or overlapping grants do not repeat a row; repeated rows of
    ``df`` stay repeated. ``carry`` names grant columns with one value for
    each principal that are added to its rows.
    """
    carry = carry or []
    grants = access_grant.where(F.col("resource") == resource).select("principal", "employee_id", *carry)
    whole = grants.where(F.col("employee_id").isNull()).drop("employee_id").distinct()
    by_row = grants.where(F.col("employee_id").isNotNull()).distinct().join(whole, "principal", "left_anti")
    # Every row gets one of a fixed number of salts, every whole-resource principal all of them.
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_SALTS)))
    everyone = whole.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(_SALTS - 1).cast("bigint"))))
    columns = ["principal", *df.columns, *carry]
    return df.join(by_row, "employee_id").select(*columns).unionByName(salted.join(everyone, "_salt").select(*columns))


def staff_tip_extracts(access_grant: DataFrame, order_service: DataFrame) -> DataFrame:
    """Every principal's extract of tip rows."""
    return entitled_rows(order_service, access_grant, "tips")


def staff_record_extracts(access_grant: DataFrame, employee: DataFrame) -> DataFrame:
    """Every principal's extract of staff records."""
    return entitled_rows(employee, access_grant, "staff_record")


def _extracts_sql(resource: str, table: str) -> str:
    return f"""
WITH g AS (SELECT DISTINCT principal, employee_id FROM access_grant WHERE resource = '{resource}'),
w AS (SELECT DISTINCT principal FROM g WHERE employee_id IS NULL),
r AS (SELECT * FROM g WHERE employee_id IS NOT NULL AND principal NOT IN (SELECT principal FROM w))
SELECT r.principal, t.* FROM {table} t JOIN r ON t.employee_id = r.employee_id
UNION ALL
SELECT w.principal, t.* FROM {table} t, w
"""


STAFF_TIP_EXTRACTS_SQL = _extracts_sql("tips", "order_service")
STAFF_RECORD_EXTRACTS_SQL = _extracts_sql("staff_record", "employee")
