"""Intake of new master data and new orders into their stores.

Records arrive in deliveries. A delivery is told by its content, so taking
the same one again adds nothing, and one that broke off is completed. Accepted
and rejected records are stored together, the latter with their reasons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasserie.functions import blank_to_null, money_product, strict_sum
from brasserie.operators.bookings import sorted_reasons
from brasserie.operators.ids import next_id_base, rank_rows
from brasserie.operators.quality import CHECKS
from brasserie.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TEXT_WIDTHS
from brasserie.sources.sinks import commit_batch, cut_lineage, read_committed

MASTER_TABLES = ("dining_table", "dish", "employee")
ORDER_CHILDREN = {"lines": "order_line", "bookings": "reservation_order", "services": "order_service"}

_REASONS = T.StructField("reasons", T.ArrayType(T.StringType()))
_NEW_ORDER = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("new_order_id", T.LongType()),
        T.StructField("ordered_at", T.TimestampNTZType()),
        T.StructField("total", T.DecimalType(38, 2)),
        *(T.StructField(c, T.LongType()) for c in (*ORDER_CHILDREN, "rejected")),
    ]
)


def delivery_id(*tables: DataFrame) -> str:
    """A name that follows from the rows of the tables, in whatever order they come."""
    parts = []
    for df in tables:
        row = F.xxhash64(*df.columns, *(F.col(c).isNull() for c in df.columns))
        again = F.xxhash64(row, *df.columns)
        sums = [F.sum(h.cast("decimal(38,0)")) for h in (row, again)]
        parts += df.agg(F.count(F.lit(1)), *sums).first()
    return "_".join(str(p) for p in parts)


# ---------------------------------------------------------------- master data


def _store_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField("record_id", T.LongType()), *SCHEMAS[table].fields, _REASONS])


def master_records(spark: SparkSession, store_path: str, table: str, batch: str | None = None) -> DataFrame:
    """Records of a master table taken so far; those with reasons are in quarantine and have no id."""
    return read_committed(spark, f"{store_path}/{table}", _store_schema(table), batch).drop("committed_at")


def run_master_data_intake(tables: dict[str, DataFrame], store_path: str) -> DataFrame:
    """Take new dining tables, dishes and employees; return the outcome of every record.

    Empty text is stored as missing. The reasons of a rejected record are the
    columns that break a check rule or their declared width; missing values
    pass. Accepted records are numbered after the store's largest id, in the
    order of the ids they were sent with.
    """
    outcomes = []
    for table in MASTER_TABLES:
        sent = tables[table]
        spark = sent.sparkSession
        (key,) = PRIMARY_KEYS[table]
        batch = delivery_id(sent)
        columns = [f.name for f in SCHEMAS[table].fields]
        texts = [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
        records = sent.withColumns({c: blank_to_null(F.col(c)) for c in texts}).withColumnRenamed(key, "record_id")
        flags = [(c.column, ~c.predicate()) for c in CHECKS if c.table == table]
        flags += [(c, F.length(c) > width) for t, c, width in TEXT_WIDTHS if t == table]
        judged = records.withColumn("reasons", F.array_distinct(sorted_reasons(flags)))
        accepted = rank_rows(judged.where(F.size("reasons") == 0), ["record_id"], key)
        accepted = accepted.withColumn(key, F.col(key) + next_id_base(master_records(spark, store_path, table), key))
        rejected = judged.where(F.size("reasons") > 0).withColumn(key, F.lit(None).cast("bigint"))
        stored = accepted.unionByName(rejected).select("record_id", *columns, "reasons")
        commit_batch(stored, f"{store_path}/{table}", batch)
        outcomes.append(
            master_records(spark, store_path, table, batch).select(
                F.lit(table).alias("table_name"),
                "record_id",
                F.col(key).alias("new_id"),
                (F.size("reasons") == 0).alias("accepted"),
                "reasons",
            )
        )
    return reduce(DataFrame.unionByName, outcomes)


MASTER_DATA_INTAKE_SQL = """
WITH judged AS (
    SELECT 'dining_table' AS table_name, table_id AS record_id,
           [CASE WHEN seats NOT IN (2, 4) THEN 'seats' END] AS broken
    FROM dining_table
    UNION ALL
    SELECT 'dish', dish_id,
           [CASE WHEN category <> '' AND category NOT IN ('entree', 'resistance', 'dessert', 'boisson')
                 THEN 'category' END,
            CASE WHEN length(dish_name) > 35 THEN 'dish_name' END,
            CASE WHEN price <= 0 THEN 'price' END]
    FROM dish
    UNION ALL
    SELECT 'employee', employee_id,
           [CASE WHEN length(city) > 50 THEN 'city' END,
            CASE WHEN length(email) > 50 OR email <> '' AND NOT contains(email, '@') THEN 'email' END,
            CASE WHEN length(first_name) > 20 THEN 'first_name' END,
            CASE WHEN length(last_name) > 20 THEN 'last_name' END,
            CASE WHEN length(phone) > 12 THEN 'phone' END,
            CASE WHEN length(postal_code) > 5 THEN 'postal_code' END,
            CASE WHEN salary < 1500 THEN 'salary' END,
            CASE WHEN length(street) > 50 THEN 'street' END]
    FROM employee
), outcome AS (
    SELECT table_name, record_id, list_filter(broken, lambda x: x IS NOT NULL) AS reasons FROM judged
)
SELECT table_name, record_id,
       CASE WHEN len(reasons) = 0
            THEN ROW_NUMBER() OVER (PARTITION BY table_name, len(reasons) = 0 ORDER BY record_id) END AS new_id,
       len(reasons) = 0 AS accepted, reasons
FROM outcome
"""


# ---------------------------------------------------------------- orders


def order_children(spark: SparkSession, store_path: str, table: str, batch: str | None = None) -> DataFrame:
    """Lines, booking links or service rows taken so far, under their new order ids.

    Those with reasons are in quarantine; ``sent_order_id`` is the id they came with.
    """
    schema = T.StructType([*SCHEMAS[table].fields, T.StructField("sent_order_id", T.LongType()), _REASONS])
    return read_committed(spark, f"{store_path}/{table}", schema, batch).drop("committed_at")


def new_orders(spark: SparkSession, store_path: str, batch: str | None = None) -> DataFrame:
    """Orders taken so far, with sent and new id, total, and the number of their children."""
    return read_committed(spark, f"{store_path}/meal_order", _NEW_ORDER, batch).drop("committed_at")


def _judge_children(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows with their reasons: unknown references, broken check rules, and dishes listed twice in an order."""
    rows = rows.distinct()
    columns = rows.columns
    flags = [(c.column, ~c.predicate()) for c in CHECKS if c.table == table]
    for child, column, parent, _ in FOREIGN_KEYS:
        if child == table:
            known = parents[parent].select(column).distinct().withColumn(f"has_{column}", F.lit(True))
            rows = rows.join(known, column, "left")
            flags.append((f"unknown_{column}", F.col(f"has_{column}").isNull()))
    if table == "order_line":
        key = list(PRIMARY_KEYS[table])
        # Lines without an order or a dish match no key here; they stay and are rejected as unknown.
        rows = rows.join(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("same_key")), key, "left")
        flags.append(("repeated_dish", F.col("same_key") > 1))
    return rows.select(*columns, sorted_reasons(flags).alias("reasons"))


def run_order_intake(tables: dict[str, DataFrame], store_path: str) -> DataFrame:
    """Take new orders with their lines, booking links and service rows; return the new orders.

    ``tables`` holds the four new tables, and the stored bookings, dishes and
    employees that they refer to. Totals come from the accepted lines at
    current prices: 0 without lines, NULL if a quantity or price is missing.

    Orders are stored first, and their children take the new ids from there.
    A run that broke off in between is completed by running it again.
    """
    orders = tables["meal_order"]
    spark = orders.sparkSession
    batch = delivery_id(orders, *(tables[t] for t in ORDER_CHILDREN.values()))
    judged = {t: cut_lineage(_judge_children(t, tables[t], tables)) for t in ORDER_CHILDREN.values()}

    accepted = F.size("reasons") == 0
    result = rank_rows(orders.select("order_id", "ordered_at").dropDuplicates(["order_id"]), ["order_id"], "new_order_id")
    result = result.withColumn("new_order_id", F.col("new_order_id") + next_id_base(new_orders(spark, store_path), "new_order_id"))
    for name, table in ORDER_CHILDREN.items():
        counts = judged[table].groupBy("order_id").agg(
            F.count_if(accepted).alias(name), F.count_if(~accepted).alias(f"rejected_{name}")
        )
        result = result.join(counts, "order_id", "left")
    priced = judged["order_line"].where(accepted).join(tables["dish"].select("dish_id", "price"), "dish_id")
    totals = priced.groupBy("order_id").agg(strict_sum(money_product("price", "quantity")).alias("total"))
    result = result.join(totals, "order_id", "left").fillna(0, [*ORDER_CHILDREN, *(f"rejected_{c}" for c in ORDER_CHILDREN)])
    result = result.withColumns(
        {
            "total": F.when(F.col("lines") == 0, F.lit(0)).otherwise(F.col("total")),
            "rejected": reduce(lambda a, b: a + b, [F.col(f"rejected_{c}") for c in ORDER_CHILDREN]),
        }
    )
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in _NEW_ORDER.fields]
    commit_batch(result.select(*declared), f"{store_path}/meal_order", batch)

    taken = new_orders(spark, store_path, batch)
    ids = taken.select(F.col("order_id").alias("sent_order_id"), F.col("new_order_id").alias("order_id"))
    for table, rows in judged.items():
        children = rows.withColumnRenamed("order_id", "sent_order_id").join(ids, "sent_order_id", "left")
        columns = [f.name for f in SCHEMAS[table].fields]
        commit_batch(children.select(*columns, "sent_order_id", "reasons"), f"{store_path}/{table}", batch)
    return taken


ORDER_INTAKE_SQL = """
WITH line AS (
    SELECT l.order_id, quantity * price AS amount,
           order_id IN (SELECT order_id FROM meal_order) AND d.dish_id IS NOT NULL AND COALESCE(quantity >= 1, TRUE)
           AND COUNT(*) OVER (PARTITION BY l.order_id, l.dish_id) = 1 AS ok
    FROM (SELECT DISTINCT order_id, dish_id, quantity FROM order_line) l LEFT JOIN dish d USING (dish_id)
), link AS (
    SELECT order_id, reservation_id IN (SELECT reservation_id FROM reservation) AS ok
    FROM (SELECT DISTINCT order_id, reservation_id FROM reservation_order)
), service AS (
    SELECT order_id, employee_id IN (SELECT employee_id FROM employee) AND COALESCE(tip >= 0, TRUE) AS ok
    FROM (SELECT DISTINCT order_id, employee_id, tip FROM order_service)
), child AS (
    SELECT order_id, 'line' AS kind, ok, amount FROM line
    UNION ALL SELECT order_id, 'link', ok, NULL FROM link
    UNION ALL SELECT order_id, 'service', ok, NULL FROM service
), counted AS (
    SELECT order_id, COUNT(*) FILTER (ok AND kind = 'line') AS lines, COUNT(*) FILTER (ok AND kind = 'link') AS bookings,
           COUNT(*) FILTER (ok AND kind = 'service') AS services, COUNT(*) FILTER (NOT ok) AS rejected,
           COUNT(amount) FILTER (ok AND kind = 'line') AS priced, SUM(amount) FILTER (ok AND kind = 'line') AS amount
    FROM child GROUP BY order_id
)
SELECT o.order_id, ROW_NUMBER() OVER (ORDER BY o.order_id) AS new_order_id, ordered_at,
       CASE WHEN COALESCE(lines, 0) = 0 THEN 0 WHEN priced = lines THEN amount END AS total,
       COALESCE(lines, 0) AS lines, COALESCE(bookings, 0) AS bookings, COALESCE(services, 0) AS services,
       COALESCE(rejected, 0) AS rejected
FROM (SELECT DISTINCT order_id, ordered_at FROM meal_order) o LEFT JOIN counted USING (order_id)
"""
