"""Business reports over the stored tables: popularity, revenue, profit,
bookings, seating and staff tips.

Each report is a function from DataFrames to a lazy DataFrame, so Catalyst
sees the whole plan: filters reach the Parquet scans, only the named columns
are read, and every aggregate runs as a partial (map-side) and a final step.

Order lines are the largest table and one dish (the house carafe) sits on a
tenth of them. Reports by dish therefore pre-aggregate the lines by
``dish_id`` before meeting the menu: each task sends at most one row per dish
through the shuffle, so the hot dish never lands whole on one task, and the
menu join runs on a few hundred rows.

Each report has a DuckDB statement of the same result next to it (``*_SQL``),
over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasserie.functions import course_rank, dinner_hour, hour_text, lunch_hour, money_product

DEFAULT_DISH = "Carafe filtrée de la maison"
MONEY_TOTAL = "decimal(38,2)"


def _lines_by_dish(order_line: DataFrame) -> DataFrame:
    """Lines, portions and NULL-free line count per dish id."""
    return order_line.groupBy("dish_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("portions"),
    )


def _priced(order_line: DataFrame, dish: DataFrame) -> DataFrame:
    """Per dish id: lines, portions and takings at the current price, with the menu columns."""
    return _lines_by_dish(order_line).join(dish, "dish_id").withColumn(
        "revenue", money_product(F.col("price"), F.col("portions"))
    )


# ---------------------------------------------------------------- dish reports


def dish_popularity(order_line: DataFrame, dish: DataFrame) -> DataFrame:
    """Portions sold per dish name; namesakes merge and unsold dishes are absent."""
    return (
        _lines_by_dish(order_line)
        .join(dish.select("dish_id", "dish_name"), "dish_id")
        .groupBy("dish_name")
        .agg(F.sum("portions").cast("bigint").alias("total_quantity"))
    )


DISH_POPULARITY_SQL = """
SELECT d.dish_name, CAST(SUM(l.quantity) AS BIGINT) AS total_quantity
FROM order_line l JOIN dish d ON l.dish_id = d.dish_id
GROUP BY d.dish_name
"""


def dish_revenue_all(order_line: DataFrame, dish: DataFrame) -> DataFrame:
    """Takings and portions of every dish name at current prices."""
    return (
        _priced(order_line, dish)
        .groupBy("dish_name")
        .agg(
            F.sum("portions").cast("bigint").alias("portions"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
    )


DISH_REVENUE_ALL_SQL = """
SELECT d.dish_name, CAST(SUM(l.quantity) AS BIGINT) AS portions,
       CAST(SUM(d.price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM order_line l JOIN dish d ON l.dish_id = d.dish_id
GROUP BY d.dish_name
"""


def dish_revenue(order_line: DataFrame, dish: DataFrame, dish_name: str = DEFAULT_DISH) -> DataFrame:
    """Takings of one named dish at its current price; namesakes add up."""
    named = dish.where(F.col("dish_name") == dish_name)
    return _priced(order_line, named).agg(F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))


DISH_REVENUE_SQL = """
SELECT CAST(SUM(d.price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM order_line l JOIN dish d ON l.dish_id = d.dish_id
WHERE d.dish_name = 'Carafe filtrée de la maison'
"""


def category_revenue_all(order_line: DataFrame, dish: DataFrame) -> DataFrame:
    """Takings at current prices per category value, exact text; NULL is its own group."""
    return (
        _priced(order_line, dish)
        .groupBy("category")
        .agg(F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))
    )


CATEGORY_REVENUE_ALL_SQL = """
SELECT d.category, CAST(SUM(d.price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM order_line l JOIN dish d ON l.dish_id = d.dish_id
GROUP BY d.category
"""


def category_revenue(order_line: DataFrame, dish: DataFrame, category: str = "boisson") -> DataFrame:
    """Takings of one category at current prices."""
    in_category = dish.where(F.col("category") == category)
    return _priced(order_line, in_category).agg(F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))


CATEGORY_REVENUE_SQL = """
SELECT CAST(SUM(d.price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM order_line l JOIN dish d ON l.dish_id = d.dish_id
WHERE d.category = 'boisson'
"""


def _order_dish_lines(meal_order: DataFrame, order_line: DataFrame, dish: DataFrame) -> DataFrame:
    """Order lines joined to their dish and order; every joined row counts.

    The dishes come first: they are few, and only their lines go on to meet the orders.
    """
    return order_line.join(dish, "dish_id").join(meal_order, "order_id")


def dish_orders_by_hour(
    meal_order: DataFrame, order_line: DataFrame, dish: DataFrame, dish_name: str = DEFAULT_DISH
) -> DataFrame:
    """Order lines (not portions) of one named dish per two-digit hour of the order time."""
    named = dish.where(F.col("dish_name") == dish_name).select("dish_id", "dish_name")
    return (
        _order_dish_lines(meal_order.select("order_id", "ordered_at"), order_line.select("order_id", "dish_id"), named)
        .groupBy("dish_name", hour_text("ordered_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("order_lines"))
    )


DISH_ORDERS_BY_HOUR_SQL = """
SELECT d.dish_name, strftime(o.ordered_at, '%H') AS hour, COUNT(*)::BIGINT AS order_lines
FROM meal_order o JOIN order_line l ON o.order_id = l.order_id JOIN dish d ON l.dish_id = d.dish_id
WHERE d.dish_name = 'Carafe filtrée de la maison'
GROUP BY 1, 2
"""


def dish_hour_counts(meal_order: DataFrame, order_line: DataFrame, dish: DataFrame) -> DataFrame:
    """Order lines per dish name and hour of day, over orders with a time."""
    timed = meal_order.where(F.col("ordered_at").isNotNull()).select("order_id", hour_text("ordered_at").alias("hour"))
    # Count lines per (dish id, hour) first: the hot dish stays spread over tasks.
    per_dish = order_line.select("order_id", "dish_id").join(timed, "order_id").groupBy("dish_id", "hour").count()
    return (
        per_dish.join(dish.select("dish_id", "dish_name"), "dish_id")
        .groupBy("dish_name", "hour")
        .agg(F.sum("count").cast("bigint").alias("order_lines"))
    )


def dish_peak_hour(meal_order: DataFrame, order_line: DataFrame, dish: DataFrame) -> DataFrame:
    """The busiest hour of each dish name by order lines, ties kept.

    The window runs over the small table of (dish name, hour) counts, at most
    24 rows per name.
    """
    counts = dish_hour_counts(meal_order, order_line, dish)
    peak = F.max("order_lines").over(Window.partitionBy("dish_name"))
    return counts.withColumn("_peak", peak).where(F.col("order_lines") == F.col("_peak")).drop("_peak")


DISH_PEAK_HOUR_SQL = """
WITH c AS (
  SELECT d.dish_name, strftime(o.ordered_at, '%H') AS hour, COUNT(*)::BIGINT AS order_lines
  FROM meal_order o JOIN order_line l ON o.order_id = l.order_id JOIN dish d ON l.dish_id = d.dish_id
  WHERE o.ordered_at IS NOT NULL
  GROUP BY 1, 2)
SELECT dish_name, hour, order_lines FROM c
WHERE order_lines = (SELECT MAX(order_lines) FROM c c2 WHERE c2.dish_name IS NOT DISTINCT FROM c.dish_name)
"""


def monthly_dish_popularity(meal_order: DataFrame, order_line: DataFrame, dish: DataFrame) -> DataFrame:
    """Portions sold per calendar month of the order and dish name."""
    timed = meal_order.where(F.col("ordered_at").isNotNull()).select(
        "order_id", F.trunc(F.to_date("ordered_at"), "month").alias("month")
    )
    per_dish = (
        order_line.select("order_id", "dish_id", "quantity")
        .join(timed, "order_id")
        .groupBy("month", "dish_id")
        .agg(F.sum("quantity").alias("portions"))
    )
    return (
        per_dish.join(dish.select("dish_id", "dish_name"), "dish_id")
        .groupBy("month", "dish_name")
        .agg(F.sum("portions").cast("bigint").alias("total_quantity"))
    )


MONTHLY_DISH_POPULARITY_SQL = """
SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS month, d.dish_name,
       CAST(SUM(l.quantity) AS BIGINT) AS total_quantity
FROM meal_order o JOIN order_line l ON o.order_id = l.order_id JOIN dish d ON l.dish_id = d.dish_id
WHERE o.ordered_at IS NOT NULL
GROUP BY 1, 2
"""


def category_order_count(
    meal_order: DataFrame, order_line: DataFrame, dish: DataFrame, category: str = "entree"
) -> DataFrame:
    """Order lines in one category and the number of distinct orders holding one."""
    in_category = dish.where(F.col("category") == category).select("dish_id")
    return _order_dish_lines(meal_order.select("order_id"), order_line.select("order_id", "dish_id"), in_category).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


CATEGORY_ORDER_COUNT_SQL = """
SELECT COUNT(*)::BIGINT AS order_lines, COUNT(DISTINCT o.order_id)::BIGINT AS distinct_orders
FROM meal_order o JOIN order_line l ON o.order_id = l.order_id JOIN dish d ON l.dish_id = d.dish_id
WHERE d.category = 'entree'
"""


def approx_category_order_count(
    meal_order: DataFrame, order_line: DataFrame, dish: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Order lines and approximate distinct orders per category value.

    The distinct count is a HyperLogLog++ sketch: fixed memory per group and
    a mergeable partial aggregate, so it does not shuffle every order id.
    A relative standard error of 1% keeps estimates well inside 5%.
    """
    return (
        _order_dish_lines(
            meal_order.select("order_id"),
            order_line.select("order_id", "dish_id"),
            dish.select("dish_id", "category"),
        )
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.approx_count_distinct("order_id", relative_error).cast("double").alias("approx_distinct_orders"),
        )
    )


def menu(dish: DataFrame) -> DataFrame:
    """Every dish with its course rank: starters, mains, drinks, desserts; other values last."""
    return dish.select(
        "dish_id", "dish_name", "category", "price", course_rank("category").alias("course_rank")
    ).orderBy(F.col("course_rank").asc_nulls_last(), "dish_id")


MENU_SQL = """
SELECT dish_id, dish_name, category, price,
       CAST(CASE category WHEN 'entree' THEN 1 WHEN 'resistance' THEN 2
                          WHEN 'boisson' THEN 3 WHEN 'dessert' THEN 4 END AS INTEGER) AS course_rank
FROM dish ORDER BY course_rank NULLS LAST, dish_id
"""

# ---------------------------------------------------------------- money


def total_revenue(meal_order: DataFrame) -> DataFrame:
    """Sum of the stored order totals; tips are not included."""
    return meal_order.agg(F.sum("total").cast(MONEY_TOTAL).alias("revenue"))


TOTAL_REVENUE_SQL = "SELECT CAST(SUM(total) AS DECIMAL(38,2)) AS revenue FROM meal_order"


def payroll(employee: DataFrame) -> DataFrame:
    """One row: the sum of all salaries."""
    return employee.agg(F.sum("salary").cast(MONEY_TOTAL).alias("payroll"))


def profit_after_payroll(meal_order: DataFrame, employee: DataFrame) -> DataFrame:
    """All-time revenue minus one full payroll; NULL when either sum is NULL."""
    return total_revenue(meal_order).select(
        (F.col("revenue") - payroll(employee).scalar()).cast(MONEY_TOTAL).alias("profit")
    )


PROFIT_AFTER_PAYROLL_SQL = """
SELECT CAST((SELECT SUM(total) FROM meal_order) - (SELECT SUM(salary) FROM employee) AS DECIMAL(38,2)) AS profit
"""


def monthly_profit(meal_order: DataFrame, employee: DataFrame) -> DataFrame:
    """Per calendar month with orders: revenue, the full payroll, and their difference."""
    return (
        meal_order.where(F.col("ordered_at").isNotNull())
        .groupBy(F.trunc(F.to_date("ordered_at"), "month").alias("month"))
        .agg(F.sum("total").cast(MONEY_TOTAL).alias("revenue"))
        .withColumn("payroll", payroll(employee).scalar())
        .withColumn("profit", (F.col("revenue") - F.col("payroll")).cast(MONEY_TOTAL))
    )


MONTHLY_PROFIT_SQL = """
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month,
       CAST(SUM(total) AS DECIMAL(38,2)) AS revenue,
       CAST((SELECT SUM(salary) FROM employee) AS DECIMAL(38,2)) AS payroll,
       CAST(SUM(total) - (SELECT SUM(salary) FROM employee) AS DECIMAL(38,2)) AS profit
FROM meal_order WHERE ordered_at IS NOT NULL
GROUP BY 1
"""


# ---------------------------------------------------------------- bookings


def sector_popularity(reservation: DataFrame) -> DataFrame:
    """Bookings per exact sector value; the NULL sector is a group that counts 0."""
    return reservation.groupBy("sector").agg(F.count("sector").alias("reservations"))


SECTOR_POPULARITY_SQL = "SELECT sector, COUNT(sector)::BIGINT AS reservations FROM reservation GROUP BY sector"


def average_party_size(reservation: DataFrame) -> DataFrame:
    """Mean party size rounded half away from zero; NULL without sizes."""
    return reservation.agg(F.round(F.avg("party_size")).cast("bigint").alias("avg_party_size"))


AVERAGE_PARTY_SIZE_SQL = "SELECT CAST(ROUND(AVG(party_size)) AS BIGINT) AS avg_party_size FROM reservation"


def reservations_on_day(reservation: DataFrame, month: int = 12, day: int = 25) -> DataFrame:
    """Bookings on one day of one month, in any year."""
    t = F.col("reserved_at")
    return reservation.where((F.month(t) == month) & (F.dayofmonth(t) == day))


RESERVATIONS_ON_DAY_SQL = """
SELECT * FROM reservation WHERE month(reserved_at) = 12 AND day(reserved_at) = 25
"""


def lunch_reservation_count(reservation: DataFrame) -> DataFrame:
    """Bookings whose hour is 11 to 14 inclusive."""
    return reservation.where(lunch_hour("reserved_at")).agg(F.count("reserved_at").alias("reservations"))


LUNCH_RESERVATION_COUNT_SQL = """
SELECT COUNT(reserved_at)::BIGINT AS reservations FROM reservation WHERE hour(reserved_at) BETWEEN 11 AND 14
"""


def dinner_reservation_count(reservation: DataFrame) -> DataFrame:
    """Bookings whose hour is 19 to 22 inclusive."""
    return reservation.where(dinner_hour("reserved_at")).agg(F.count("reserved_at").alias("reservations"))


DINNER_RESERVATION_COUNT_SQL = """
SELECT COUNT(reserved_at)::BIGINT AS reservations FROM reservation WHERE hour(reserved_at) BETWEEN 19 AND 22
"""


def daily_service_counts(reservation: DataFrame) -> DataFrame:
    """Bookings per calendar day at lunch, at dinner and at other hours."""
    t = F.col("reserved_at")
    return (
        reservation.where(t.isNotNull())
        .groupBy(F.to_date(t).alias("day"))
        .agg(
            F.count_if(lunch_hour(t)).alias("lunch"),
            F.count_if(dinner_hour(t)).alias("dinner"),
            F.count_if(~(lunch_hour(t) | dinner_hour(t))).alias("other"),
        )
    )


DAILY_SERVICE_COUNTS_SQL = """
SELECT CAST(reserved_at AS DATE) AS day,
       COUNT(*) FILTER (WHERE hour(reserved_at) BETWEEN 11 AND 14)::BIGINT AS lunch,
       COUNT(*) FILTER (WHERE hour(reserved_at) BETWEEN 19 AND 22)::BIGINT AS dinner,
       COUNT(*) FILTER (WHERE NOT (hour(reserved_at) BETWEEN 11 AND 14 OR hour(reserved_at) BETWEEN 19 AND 22))::BIGINT
         AS other
FROM reservation WHERE reserved_at IS NOT NULL
GROUP BY 1
"""


# ---------------------------------------------------------------- seating


def seating_capacity(dining_table: DataFrame) -> DataFrame:
    """Number of tables and of seats, invalid seat counts included."""
    return dining_table.agg(
        F.count("table_id").alias("table_count"),
        F.sum("seats").cast("bigint").alias("seat_count"),
    )


SEATING_CAPACITY_SQL = """
SELECT COUNT(table_id)::BIGINT AS table_count, CAST(SUM(seats) AS BIGINT) AS seat_count FROM dining_table
"""


def assigned_table_count(table_assignment: DataFrame) -> DataFrame:
    """Assignment rows naming a table, finished or not, and the distinct tables they name."""
    return table_assignment.agg(
        F.count("table_id").alias("assignments"),
        F.count_distinct("table_id").alias("distinct_tables"),
    )


ASSIGNED_TABLE_COUNT_SQL = """
SELECT COUNT(table_id)::BIGINT AS assignments, COUNT(DISTINCT table_id)::BIGINT AS distinct_tables
FROM table_assignment
"""


def released_seats(table_assignment: DataFrame, dining_table: DataFrame) -> DataFrame:
    """Seats summed over finished assignments: one count per finished row, times ignored.

    This is the threshold the capacity rule admits parties against. Finished
    rows are counted per table first, so the join meets at most one row per
    table.
    """
    finished = (
        table_assignment.where(F.col("ended_at").isNotNull())
        .groupBy("table_id")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    return (
        finished.join(dining_table.select("table_id", "seats"), "table_id")
        .agg(F.sum(F.col("seats").cast("bigint") * F.col("uses")).cast("bigint").alias("released_seats"))
    )


RELEASED_SEATS_SQL = """
SELECT CAST(SUM(t.seats) AS BIGINT) AS released_seats
FROM table_assignment a JOIN dining_table t ON a.table_id = t.table_id
WHERE a.ended_at IS NOT NULL
"""


def _wall_clock(moment: dt.datetime):
    """A timestamp_ntz literal from text, so no session or machine time zone applies."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def table_turnover(table_assignment: DataFrame, day: dt.date = dt.date(2024, 12, 29)) -> DataFrame:
    """Assignments per table and stored start time on one day.

    The day is a half-open range on the timestamp, which the Parquet scan can
    use to skip row groups, instead of a test on a formatted date.
    """
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    t = F.col("started_at")
    return (
        table_assignment.where((t >= _wall_clock(start)) & (t < _wall_clock(end)))
        .groupBy("table_id", "started_at")
        .agg(F.count(F.lit(1)).alias("reservations"))
    )


TABLE_TURNOVER_SQL = """
SELECT table_id, started_at, COUNT(*)::BIGINT AS reservations
FROM table_assignment
WHERE started_at >= TIMESTAMP '2024-12-29 00:00:00' AND started_at < TIMESTAMP '2024-12-30 00:00:00'
GROUP BY 1, 2
"""


def table_turnover_by_day(table_assignment: DataFrame) -> DataFrame:
    """Per table and calendar day of the stored start: assignments and distinct bookings."""
    return (
        table_assignment.where(F.col("started_at").isNotNull() & F.col("table_id").isNotNull())
        .groupBy("table_id", F.to_date("started_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("assignments"),
            F.count_distinct("reservation_id").alias("distinct_reservations"),
        )
    )


TABLE_TURNOVER_BY_DAY_SQL = """
SELECT table_id, CAST(started_at AS DATE) AS day, COUNT(*)::BIGINT AS assignments,
       COUNT(DISTINCT reservation_id)::BIGINT AS distinct_reservations
FROM table_assignment WHERE started_at IS NOT NULL AND table_id IS NOT NULL
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- staff


def employee_detail(employee: DataFrame, employee_id: int = 1) -> DataFrame:
    """One employee's full record; no row for an unknown id."""
    return employee.where(F.col("employee_id") == employee_id)


EMPLOYEE_DETAIL_SQL = "SELECT * FROM employee WHERE employee_id = 1"


def employee_tips(employee: DataFrame, order_service: DataFrame, employee_id: int = 1) -> DataFrame:
    """Total tips of one employee with their names; no row if they served nothing."""
    return (
        employee.where(F.col("employee_id") == employee_id)
        .select("employee_id", "last_name", "first_name")
        .join(order_service.select("employee_id", "tip"), "employee_id")
        .groupBy("last_name", "first_name")
        .agg(F.sum("tip").cast(MONEY_TOTAL).alias("total_tips"))
    )


EMPLOYEE_TIPS_SQL = """
SELECT e.last_name, e.first_name, CAST(SUM(s.tip) AS DECIMAL(38,2)) AS total_tips
FROM employee e JOIN order_service s ON e.employee_id = s.employee_id
WHERE e.employee_id = 1
GROUP BY 1, 2
"""


def employee_tips_all(employee: DataFrame, order_service: DataFrame) -> DataFrame:
    """Served orders and total tips of every employee with at least one service row.

    Service rows are summed per employee before the join, so a heavily loaded
    waiter costs one row per task in the shuffle, not one row per order.
    """
    per_employee = order_service.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("services"), F.sum("tip").alias("total_tips")
    )
    return employee.select("employee_id", "last_name", "first_name").join(per_employee, "employee_id").select(
        "employee_id",
        "last_name",
        "first_name",
        "services",
        F.col("total_tips").cast(MONEY_TOTAL).alias("total_tips"),
    )


EMPLOYEE_TIPS_ALL_SQL = """
SELECT e.employee_id, e.last_name, e.first_name, COUNT(*)::BIGINT AS services,
       CAST(SUM(s.tip) AS DECIMAL(38,2)) AS total_tips
FROM employee e JOIN order_service s ON e.employee_id = s.employee_id
GROUP BY 1, 2, 3
"""


def employee_monthly_tips(order_service: DataFrame, meal_order: DataFrame) -> DataFrame:
    """Served orders and tips per employee and calendar month of the order, for payroll.

    Service rows meet their order on ``order_id`` (repeated order rows are
    copies and count once); rows of unknown orders or orders without a time
    are left out. The aggregate is partial per task first, so a heavily
    loaded waiter never sends all their rows through one shuffle partition.
    """
    months = (
        meal_order.where(F.col("ordered_at").isNotNull())
        .select("order_id", F.trunc(F.to_date("ordered_at"), "month").alias("month"))
        .distinct()
    )
    return (
        order_service.select("employee_id", "order_id", "tip")
        .join(months, "order_id")
        .groupBy("employee_id", "month")
        .agg(F.count(F.lit(1)).alias("services"), F.sum("tip").cast(MONEY_TOTAL).alias("total_tips"))
    )


EMPLOYEE_MONTHLY_TIPS_SQL = """
WITH m AS (
  SELECT DISTINCT order_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month
  FROM meal_order WHERE ordered_at IS NOT NULL)
SELECT s.employee_id, m.month, COUNT(*)::BIGINT AS services, CAST(SUM(s.tip) AS DECIMAL(38,2)) AS total_tips
FROM order_service s JOIN m ON s.order_id = m.order_id
GROUP BY 1, 2
"""


def sector_monthly_bookings(reservation: DataFrame) -> DataFrame:
    """Bookings and guests per exact sector value and calendar month, for seasonal staffing.

    Bookings without a time are left out; a NULL sector is its own group.
    guests sums the party sizes, NULLs skipped (NULL if all are NULL).
    """
    return (
        reservation.where(F.col("reserved_at").isNotNull())
        .groupBy("sector", F.trunc(F.to_date("reserved_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("party_size").cast("bigint").alias("guests"))
    )


SECTOR_MONTHLY_BOOKINGS_SQL = """
SELECT sector, CAST(date_trunc('month', reserved_at) AS DATE) AS month, COUNT(*)::BIGINT AS bookings,
       CAST(SUM(party_size) AS BIGINT) AS guests
FROM reservation WHERE reserved_at IS NOT NULL
GROUP BY 1, 2
"""
