"""The itemised bill of every booking as one nested row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasserie.functions import money_product, strict_sum

_MONEY = "decimal(38,2)"


def _shared(column: str) -> Column:
    """The value that all rows of a group have, or NULL."""
    return F.when((F.count(column) == F.count(F.lit(1))) & (F.min(column) == F.max(column)), F.min(column)).alias(column)


def booking_receipts(
    reservation: DataFrame,
    reservation_order: DataFrame,
    meal_order: DataFrame,
    order_line: DataFrame,
    dish: DataFrame,
    order_service: DataFrame,
    table_assignment: DataFrame,
) -> DataFrame:
    """One row for each booking with an order: guest, dishes with amounts, total, tips, staff and tables.

    Repeated rows count once, and an order of two bookings is on both bills. A
    missing quantity or price makes the dish's amount and the total NULL. Lines
    are summed by order and dish before they meet the bookings.
    """
    guests = reservation.distinct().groupBy("reservation_id").agg(_shared("guest_name"), _shared("reserved_at"))
    links = reservation_order.distinct().join(meal_order.select("order_id"), "order_id", "left_semi")
    links = links.join(reservation.select("reservation_id"), "reservation_id", "left_semi")

    eaten = order_line.distinct().groupBy("order_id", "dish_id").agg(strict_sum("quantity").alias("quantity"))
    eaten = links.join(eaten, "order_id").groupBy("reservation_id", "dish_id").agg(strict_sum("quantity").alias("quantity"))
    item = F.struct("dish_id", "dish_name", F.col("quantity").cast("long").alias("quantity"), money_product("price", "quantity").cast(_MONEY).alias("amount"))
    dishes = eaten.join(dish, "dish_id").select("reservation_id", item.alias("item")).groupBy("reservation_id").agg(
        F.sort_array(F.collect_list("item")).alias("dishes"), strict_sum("item.amount").cast(_MONEY).alias("total")
    )

    served = links.join(order_service.distinct(), "order_id").groupBy("reservation_id").agg(
        F.sum("tip").alias("tips"), F.sort_array(F.collect_set("employee_id")).alias("served_by")
    )
    tables = table_assignment.groupBy("reservation_id").agg(F.sort_array(F.collect_set("table_id")).alias("table_ids"))

    bills = links.select("reservation_id").distinct().join(guests, "reservation_id")
    for part in (dishes, served, tables):
        bills = bills.join(part, "reservation_id", "left")
    or_empty = lambda c: F.coalesce(c, F.array().cast(dict(bills.dtypes)[c])).alias(c)
    total = F.when(F.col("dishes").isNull(), F.lit(0)).otherwise(F.col("total")).cast(_MONEY)
    tips = F.coalesce("tips", F.lit(0)).cast(_MONEY)
    return bills.select(
        "reservation_id", "guest_name", "reserved_at", or_empty("dishes"), total.alias("total"), tips.alias("tips"), or_empty("served_by"), or_empty("table_ids")
    )
