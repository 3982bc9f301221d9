"""Order tables stored by order id.

Reports that follow order lines to their orders and bookings join on
``order_id``. Tables stored in buckets of that id are already where such a
join needs them, so Spark reads and joins them bucket by bucket and never
shuffles order lines. The shuffle is paid once, when the tables are stored.

A line is one dish of one order, so an order has at most as many lines as the
menu has dishes, and no bucket outgrows the others by much.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from brasserie.schema import SCHEMAS
from brasserie.sources.sinks import write_snapshot

BY_ORDER = ("meal_order", "order_line", "reservation_order", "order_service")
_LAYOUT = "name string, buckets int"


def _register(spark: SparkSession, folder: str, name: str, buckets: int) -> str:
    """Make the bucketed table known to the session's catalog; its files are the only thing that is kept."""
    known_as = f"{name}_by_order_{sha256(folder.encode()).hexdigest()[:16]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
    place = f"{folder}/{name}".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {known_as} ({columns}) USING parquet"
        f" CLUSTERED BY (order_id) SORTED BY (order_id) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    return known_as


def store_by_order(tables: Mapping[str, DataFrame], folder: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Store the order tables among ``tables`` in a new folder, rows unchanged, and return them as stored.

    ``buckets`` is the session's number of shuffle partitions unless given.
    With fewer than that, Spark may still shuffle lines to spread a join over
    more tasks. A store that broke off half-way cannot be opened.
    """
    spark = next(iter(tables.values())).sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    layout = spark.createDataFrame([(name, buckets) for name in BY_ORDER if name in tables], _LAYOUT)
    write_snapshot(layout, f"{folder}/begun")  # refuses a folder in use
    for name in BY_ORDER:
        if name in tables:
            rows = tables[name].select(*SCHEMAS[name].names).repartition(buckets, "order_id")  # one file for each bucket
            rows.write.insertInto(_register(spark, folder, name, buckets))
    write_snapshot(layout, f"{folder}/layout")
    return open_by_order(spark, folder)


def open_by_order(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The order tables stored in ``folder``, by this session or an earlier one."""
    layout = spark.read.parquet(f"{folder}/layout").collect()  # one row for each table
    return {r.name: spark.table(_register(spark, folder, r.name, r.buckets)) for r in layout}
