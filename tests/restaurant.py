"""A small invented restaurant: 8 tables, 3 employees, 10 dishes, 6 bookings
in 2024, 7 assignments, 4 orders with 17 lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from brasserie.schema import SCHEMAS


def at(day: str, time: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-{day} {time}")


def money(amount: str) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"))


def restaurant_rows() -> dict[str, list[tuple]]:
    start = {1: at("05-04", "12:15"), 2: at("05-04", "12:15"), 3: at("05-11", "20:00"), 4: at("05-25", "19:30"),
             5: at("06-02", "13:00"), 6: at("12-25", "11:30")}
    return {
        "dining_table": [(1, 2), (2, 2), (3, 2), (4, 4), (5, 4), (6, 4), (7, 4), (8, 4)],
        "employee": [
            (1, "Adler", "Mina", "0700000001", money("1600"), dt.datetime(2022, 2, 1), "4 quai Bleu", "Nantes", "44000",
             "mina@example.com"),
            (2, "Okoye", "Sam", "0700000002", money("1850"), dt.datetime(2021, 5, 3), "9 quai Bleu", "Nantes", "44000",
             "sam@example.com"),
            (3, "Silva", "Rui", "0700000003", money("2400"), dt.datetime(2018, 10, 1), "2 place Verte", "Nantes", "44100",
             "rui@example.com"),
        ],
        "dish": [
            (i, f"dish-{i}", money(price), category)
            for i, price, category in [
                (1, "5.50", "entree"), (2, "6.20", "entree"),
                (3, "13", "resistance"), (4, "15.50", "resistance"), (5, "12.40", "resistance"),
                (6, "2.10", "boisson"), (7, "1.80", "boisson"),
                (8, "4.90", "dessert"), (9, "6", "dessert"), (10, "7.30", "dessert"),
            ]
        ],
        "reservation": [
            (i, f"guest-{i}", party, start[i], sector)
            for i, party, sector in [
                (1, 2, "Interieur"), (2, 5, "Terasse"), (3, 4, "Etage"), (4, 3, "Interieur"), (5, 8, "Interieur"), (6, 1, "Etage"),
            ]
        ],
        "table_assignment": [
            (1, 1, start[1], at("05-04", "13:20")),
            (2, 4, start[2], at("05-04", "14:00")),
            (2, 2, start[2], at("05-04", "14:00")),
            (3, 4, start[3], at("05-11", "21:45")),
            (4, 6, start[4], None),
            (5, 7, start[5], at("06-02", "14:30")),
            (5, 8, start[5], at("06-02", "14:30")),
        ],
        "meal_order": [(1, start[1], money("39.10")), (2, start[2], money("127.90")), (3, start[3], money("70")), (4, start[5], money("142.40"))],
        "reservation_order": [(1, 1), (2, 2), (3, 3), (4, 5)],
        "order_line": [
            (1, 1, 2), (1, 3, 2), (1, 6, 1),
            (2, 2, 3), (2, 3, 1), (2, 4, 5), (2, 7, 5), (2, 8, 2),
            (3, 3, 4), (3, 6, 4), (3, 7, 2), (3, 9, 1),
            (4, 1, 4), (4, 2, 1), (4, 3, 1), (4, 5, 7), (4, 7, 8),
        ],
        "order_service": [(1, 1, money("3")), (2, 2, money("0")), (2, 3, money("6.50")), (3, 4, money("12"))],
    }


def frames(spark: SparkSession, rows: dict[str, list[tuple]] | None = None) -> dict[str, DataFrame]:
    rows = rows if rows is not None else restaurant_rows()
    return {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}


def frame(spark: SparkSession, table: str, data: list[tuple]) -> DataFrame:
    return spark.createDataFrame(data, SCHEMAS[table])
