"""Runnable reports and jobs over a data folder.

Each function takes a session and a folder holding the tables as
``{name}.parquet`` and returns the result as a lazy DataFrame. Jobs that
write (intake, snapshots, extracts, streams) do so under a fresh folder in
the session's shared checkpoint folder and return what they wrote.
Report parameters (an employee, a dish, a day, a category) use their usual
defaults here; the operators take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.operators import bookings, demand, guests, ids, orders, quality, receipts, reports, sales_breaks, seating, sectors, utilisation
from brasserie.plans import intake, jobs
from brasserie.plans.views import publish_views as register_views
from brasserie.plans.views import view_row_counts
from brasserie.schema import STORED_TABLES
from brasserie.sources.order_store import store_by_order
from brasserie.sources.sinks import new_run_dir
from brasserie.sources.tables import Tables, load_table, table_path
from brasserie.streaming.booking_intake import run_booking_intake_stream
from brasserie.streaming.booking_waitlist import run_booking_waitlist_stream
from brasserie.streaming.dish_popularity import run_dish_popularity_stream
from brasserie.streaming.hourly_order_flow import run_hourly_order_flow
from brasserie.streaming.order_totals import run_order_totals_stream
from brasserie.streaming.sector_revenue import run_sector_revenue_stream


def _stored(t: Tables) -> dict[str, DataFrame]:
    return {name: t[name] for name in STORED_TABLES}


# ---------------------------------------------------------------- sources and views


def typed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "reservation")


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    names = register_views(spark, Tables(spark, data_dir))
    return view_row_counts(spark, names)


# ---------------------------------------------------------------- checks


def check_table_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_table_seats(Tables(spark, data_dir).dining_table)


def check_minimum_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_minimum_salary(Tables(spark, data_dir).employee)


def check_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_email(Tables(spark, data_dir).employee)


def check_dish_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_dish_category(Tables(spark, data_dir).dish)


def check_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_quantity(Tables(spark, data_dir).order_line)


def check_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_tip(Tables(spark, data_dir).order_service)


def check_assignment_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return seating.check_assignment_interval(t.table_assignment, t.reservation)


def check_service_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_service_hours(Tables(spark, data_dir).reservation)


def check_party_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_party_size(Tables(spark, data_dir).reservation)


def check_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_sector(Tables(spark, data_dir).reservation)


def check_dish_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_dish_price(Tables(spark, data_dir).dish)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.primary_key_violations(_stored(Tables(spark, data_dir)))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.foreign_key_violations(_stored(Tables(spark, data_dir)))


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.length_violations(_stored(Tables(spark, data_dir)))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_report(_stored(Tables(spark, data_dir)))


def quality_gate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.run_quality_gate(_stored(Tables(spark, data_dir)), new_run_dir(spark, "quality_gate"))


# ---------------------------------------------------------------- reports


def dish_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.dish_popularity(t.order_line, t.dish)


def dish_revenue_all(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.dish_revenue_all(t.order_line, t.dish)


def dish_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.dish_revenue(t.order_line, t.dish)


def category_revenue_all(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.category_revenue_all(t.order_line, t.dish)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.category_revenue(t.order_line, t.dish)


def dish_orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.dish_orders_by_hour(t.meal_order, t.order_line, t.dish)


def dish_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.dish_peak_hour(t.meal_order, t.order_line, t.dish)


def monthly_dish_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.monthly_dish_popularity(t.meal_order, t.order_line, t.dish)


def category_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.category_order_count(t.meal_order, t.order_line, t.dish)


def approx_category_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.approx_category_order_count(t.meal_order, t.order_line, t.dish)


def menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.menu(Tables(spark, data_dir).dish)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_revenue(Tables(spark, data_dir).meal_order)


def profit_after_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.profit_after_payroll(t.meal_order, t.employee)


def monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.monthly_profit(t.meal_order, t.employee)


def sector_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sector_popularity(Tables(spark, data_dir).reservation)


def sector_monthly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sector_monthly_bookings(Tables(spark, data_dir).reservation)


def average_party_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.average_party_size(Tables(spark, data_dir).reservation)


def reservations_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reservations_on_day(Tables(spark, data_dir).reservation)


def lunch_reservation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lunch_reservation_count(Tables(spark, data_dir).reservation)


def dinner_reservation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dinner_reservation_count(Tables(spark, data_dir).reservation)


def daily_service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_service_counts(Tables(spark, data_dir).reservation)


def seating_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seating_capacity(Tables(spark, data_dir).dining_table)


def assigned_table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.assigned_table_count(Tables(spark, data_dir).table_assignment)


def released_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.released_seats(t.table_assignment, t.dining_table)


def table_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_turnover(Tables(spark, data_dir).table_assignment, dt.date(2024, 12, 29))


def table_turnover_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_turnover_by_day(Tables(spark, data_dir).table_assignment)


def employee_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.employee_detail(Tables(spark, data_dir).employee, 1)


def employee_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.employee_tips(t.employee, t.order_service, 1)


def employee_monthly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.employee_monthly_tips(t.order_service, t.meal_order)


def employee_tips_all(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.employee_tips_all(t.employee, t.order_service)


# ---------------------------------------------------------------- sectors


def _chain(t: Tables) -> tuple[DataFrame, ...]:
    return t.reservation, t.reservation_order, t.meal_order, t.order_line, t.dish


def sector_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.sector_order_lines(*_chain(Tables(spark, data_dir)))


def dishes_matching_sector_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.dishes_matching_sector_count(*_chain(Tables(spark, data_dir)))


def dishes_in_all_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.dishes_in_all_sectors(*_chain(Tables(spark, data_dir)))


def sector_dish_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.sector_dish_matrix(*_chain(Tables(spark, data_dir)))


def sector_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.sector_revenue(*_chain(Tables(spark, data_dir)))


def sector_revenue_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takings per sector from order tables stored by order id."""
    t = Tables(spark, data_dir)
    orders_of = {name: t[name] for name in ("meal_order", "order_line", "reservation_order")}
    stored = store_by_order(orders_of, new_run_dir(spark, "orders_by_id"))
    return sectors.sector_revenue(t.reservation, stored["reservation_order"], stored["meal_order"], stored["order_line"], t.dish)


# ---------------------------------------------------------------- seating


def admit_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return seating.admit_reservations(t.reservation, t.table_assignment, t.dining_table)


def admit_by_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return seating.admit_by_availability(t.reservation, t.table_assignment, t.dining_table)


def hourly_seat_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return seating.hourly_seat_occupancy(t.table_assignment, t.dining_table)


def double_booked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return seating.double_booked_tables(Tables(spark, data_dir).table_assignment)


def seat_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return jobs.run_seat_bookings(t.reservation, t.table_assignment, t.dining_table, new_run_dir(spark, "seat_bookings"))


def assignment_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return jobs.run_assignment_intake(
        t.table_assignment, t.reservation, t.dining_table, new_run_dir(spark, "assignment_intake")
    )


# ---------------------------------------------------------------- bookings


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    batch = t.booking_intake.select("arrival_seq")
    return ids.assign_ids(batch, t.reservation, "reservation_id", ["arrival_seq"]).select(
        "arrival_seq", "reservation_id"
    )


def booking_intake_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return jobs.run_booking_intake(
        t.booking_intake, t.reservation, t.table_assignment, t.dining_table, new_run_dir(spark, "booking_intake")
    )


def booking_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return run_booking_intake_stream(
        spark,
        table_path(data_dir, "booking_intake"),
        t.reservation,
        t.table_assignment,
        t.dining_table,
        new_run_dir(spark, "booking_intake_stream"),
    )


def apply_service_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = Tables(spark, data_dir).order_service.drop("tip")
    return bookings.apply_defaults(batch, "order_service")


def update_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "update_reservations")
    return jobs.run_update_reservations(
        Tables(spark, data_dir).reservation,
        F.col("sector") == "Terrasse",
        {"sector": F.lit("Terasse")},
        table_path(run, "reservation"),
        f"{run}/rejected",
    )


def delete_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "delete_reservations")
    cutoff = F.lit("2023-03-01 00:00:00").cast("timestamp_ntz")
    return jobs.run_delete_reservations(
        t.reservation,
        F.col("reserved_at") < cutoff,
        [t.table_assignment, t.reservation_order],
        table_path(run, "reservation"),
        f"{run}/blocked",
    )


# ---------------------------------------------------------------- orders


def order_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.order_total_drift(t.meal_order, t.order_line, t.dish)


def _feed_changes(t: Tables, sign: int) -> DataFrame:
    """The inserts (+1) or deletes (-1) of the line change feed, each change once."""
    return t.line_change.dropDuplicates(["change_seq"]).where(F.col("sign") == sign)


def order_totals_add(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    new_lines = _feed_changes(t, 1).select("order_id", "dish_id", "quantity")
    return orders.order_totals_add(t.meal_order, new_lines, t.dish)


def order_totals_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    keys = _feed_changes(t, -1).select("order_id", "dish_id")
    totals, _ = orders.order_totals_remove(t.meal_order, t.order_line, keys, t.dish)
    return totals


def order_line_changes_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return jobs.run_line_changes(
        t.line_change, t.order_line, t.meal_order, t.dish, new_run_dir(spark, "order_line_changes")
    )


def order_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return run_order_totals_stream(
        spark, table_path(data_dir, "line_change"), t.meal_order, t.dish, new_run_dir(spark, "order_totals")
    )


def stream_dish_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return run_dish_popularity_stream(
        spark, table_path(data_dir, "line_change"), t.order_line, t.dish, new_run_dir(spark, "dish_popularity")
    )


def stream_sector_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    feed, out = table_path(data_dir, "line_change"), new_run_dir(spark, "sector_revenue")
    return run_sector_revenue_stream(
        spark, feed, t.reservation, t.reservation_order, t.meal_order, t.order_line, t.dish, out
    )


# ---------------------------------------------------------------- access


def staff_tip_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return jobs.run_extracts(t.order_service, t.access_grant, "tips", f"{new_run_dir(spark, 'tips')}/extracts")


def staff_record_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return jobs.run_extracts(
        t.employee, t.access_grant, "staff_record", f"{new_run_dir(spark, 'records')}/extracts"
    )


# ---------------------------------------------------------------- new records


def master_data_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.run_master_data_intake(_stored(Tables(spark, data_dir)), new_run_dir(spark, "master_data_intake"))


def order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.run_order_intake(_stored(Tables(spark, data_dir)), new_run_dir(spark, "order_intake"))


# ---------------------------------------------------------------- planning


def dish_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return demand.dish_pairs(t.order_line, t.dish)


def dish_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return demand.dish_demand_forecast(t.meal_order, t.order_line, t.dish, dt.date(2024, 12, 4))


def dish_sales_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    period = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
    return sales_breaks.dish_sales_breaks(sales_breaks.daily_portions(t.meal_order, t.order_line, t.dish, *period), *period)


def table_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return utilisation.table_utilisation(t.dining_table, t.table_assignment)


# ---------------------------------------------------------------- guests and seats


def booking_waitlist(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    feed, out = table_path(data_dir, "booking_intake"), new_run_dir(spark, "booking_waitlist")
    return run_booking_waitlist_stream(spark, feed, t.table_assignment, t.dining_table, out)


def reseat_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return jobs.run_reseat_tables(t.table_assignment, t.dining_table, new_run_dir(spark, "reseat_tables"))


def guest_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return guests.guest_spellings(Tables(spark, data_dir).reservation)


def guests_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.run_guests_by_period(Tables(spark, data_dir).reservation, new_run_dir(spark, "guests_by_period"))


# ---------------------------------------------------------------- takings


def takings_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sectors.takings_cube(t.reservation, t.reservation_order, t.meal_order, t.order_line, t.dish)


def booking_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return receipts.booking_receipts(
        t.reservation, t.reservation_order, t.meal_order, t.order_line, t.dish, t.order_service, t.table_assignment
    )


def discovered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.run_key_discovery(_stored(Tables(spark, data_dir)), new_run_dir(spark, "discovered_keys"))


def hourly_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hourly_order_flow(spark, table_path(data_dir, "line_change"), new_run_dir(spark, "hourly_order_flow"))
