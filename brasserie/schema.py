"""Declared schemas and business constants of the restaurant data model.

Every stored table has one explicit ``StructType``. Scans read with these
schemas instead of inferring them, ingestion parses raw text into them, and
the data-quality jobs take their rules from the constants below, so a rule is
declared once and used everywhere.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RESERVATION = _struct(
    ("reservation_id", T.LongType()),
    ("guest_name", T.StringType()),
    ("party_size", T.IntegerType()),
    ("reserved_at", TS),
    ("sector", T.StringType()),
)
DINING_TABLE = _struct(("table_id", T.LongType()), ("seats", T.IntegerType()))
MEAL_ORDER = _struct(("order_id", T.LongType()), ("ordered_at", TS), ("total", MONEY))
DISH = _struct(
    ("dish_id", T.LongType()),
    ("dish_name", T.StringType()),
    ("price", MONEY),
    ("category", T.StringType()),
)
EMPLOYEE = _struct(
    ("employee_id", T.LongType()),
    ("last_name", T.StringType()),
    ("first_name", T.StringType()),
    ("phone", T.StringType()),
    ("salary", MONEY),
    ("hired_at", TS),
    ("street", T.StringType()),
    ("city", T.StringType()),
    ("postal_code", T.StringType()),
    ("email", T.StringType()),
)
ORDER_SERVICE = _struct(("employee_id", T.LongType()), ("order_id", T.LongType()), ("tip", MONEY))
TABLE_ASSIGNMENT = _struct(
    ("reservation_id", T.LongType()),
    ("table_id", T.LongType()),
    ("started_at", TS),
    ("ended_at", TS),
)
ORDER_LINE = _struct(("order_id", T.LongType()), ("dish_id", T.LongType()), ("quantity", T.IntegerType()))
RESERVATION_ORDER = _struct(("order_id", T.LongType()), ("reservation_id", T.LongType()))

# Feeds and reference data that arrive next to the stored tables.
BOOKING_INTAKE = _struct(
    ("arrival_seq", T.LongType()),
    ("received_at", TS),
    ("reservation_id", T.StringType()),
    ("guest_name", T.StringType()),
    ("party_size", T.StringType()),
    ("reserved_at", T.StringType()),
    ("sector", T.StringType()),
)
LINE_CHANGE = _struct(
    ("change_seq", T.LongType()),
    ("changed_at", TS),
    ("order_id", T.LongType()),
    ("dish_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("sign", T.IntegerType()),
)
ACCESS_GRANT = _struct(("principal", T.StringType()), ("resource", T.StringType()), ("employee_id", T.LongType()))

SCHEMAS: dict[str, T.StructType] = {
    "reservation": RESERVATION,
    "dining_table": DINING_TABLE,
    "meal_order": MEAL_ORDER,
    "dish": DISH,
    "employee": EMPLOYEE,
    "order_service": ORDER_SERVICE,
    "table_assignment": TABLE_ASSIGNMENT,
    "order_line": ORDER_LINE,
    "reservation_order": RESERVATION_ORDER,
    "booking_intake": BOOKING_INTAKE,
    "line_change": LINE_CHANGE,
    "access_grant": ACCESS_GRANT,
}

# The nine stored tables of the model, in the order reports list them.
STORED_TABLES = (
    "reservation",
    "dining_table",
    "meal_order",
    "dish",
    "employee",
    "order_service",
    "table_assignment",
    "order_line",
    "reservation_order",
)

# Primary keys of the stored tables: five simple keys and four composite ones.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "reservation": ("reservation_id",),
    "dining_table": ("table_id",),
    "meal_order": ("order_id",),
    "dish": ("dish_id",),
    "employee": ("employee_id",),
    "order_service": ("employee_id", "order_id"),
    "table_assignment": ("reservation_id", "table_id"),
    "order_line": ("order_id", "dish_id"),
    "reservation_order": ("order_id", "reservation_id"),
}

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("order_service", "employee_id", "employee", "employee_id"),
    ("order_service", "order_id", "meal_order", "order_id"),
    ("table_assignment", "reservation_id", "reservation", "reservation_id"),
    ("table_assignment", "table_id", "dining_table", "table_id"),
    ("order_line", "order_id", "meal_order", "order_id"),
    ("order_line", "dish_id", "dish", "dish_id"),
    ("reservation_order", "order_id", "meal_order", "order_id"),
    ("reservation_order", "reservation_id", "reservation", "reservation_id"),
)

# Declared text widths, as (table, column, maximum characters).
TEXT_WIDTHS: tuple[tuple[str, str, int], ...] = (
    ("reservation", "guest_name", 20),
    ("reservation", "sector", 20),
    ("dish", "dish_name", 35),
    ("dish", "category", 10),
    ("employee", "last_name", 20),
    ("employee", "first_name", 20),
    ("employee", "phone", 12),
    ("employee", "street", 50),
    ("employee", "city", 50),
    ("employee", "postal_code", 5),
    ("employee", "email", 50),
)

# Allowed values of the enumerated columns; the terrace is spelled with one r.
SECTORS = ("Interieur", "Terasse", "Etage")
CATEGORIES = ("entree", "resistance", "dessert", "boisson")
# Menu order of the courses: starters, mains, drinks, desserts.
COURSE_ORDER = ("entree", "resistance", "boisson", "dessert")
TABLE_SEAT_SIZES = (2, 4)
MINIMUM_SALARY = 1500
# Service hours, inclusive on the hour: lunch 11:00-14:59, dinner 19:00-22:59.
LUNCH_HOURS = (11, 14)
DINNER_HOURS = (19, 22)
# Text format of booking times in raw records.
BOOKING_TIME_FORMAT = "dd-MM-yyyy HH:mm"
# Error code the capacity rule raises for a party that does not fit.
NO_CAPACITY_ERROR = -20001
