"""Dry-run queries that run part of the refresh on a folder's raw tables and return the stored output.

They write to a temporary warehouse, so a new extract or a configuration change can be tested without affecting
production tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.operators.frames import literal_frame, union_by_name
from nightaudit.plans import gold, rejects
from nightaudit.plans.entities import (
    BOOKINGS,
    ENTITIES,
    HOTELS,
    PAYMENTS,
    ROOM_INVENTORY,
    ROOM_TYPES,
    Entity,
)
from nightaudit.refresh import steps
from nightaudit.refresh.status import compare_tables
from nightaudit.rules import Rules
from nightaudit.schemas import BIGINT, DASHBOARD, INT, TEXT, build_schema
from nightaudit.sources.csv_files import CsvOptions, read_csv
from nightaudit.sources.database import Database
from nightaudit.sources.scratch import materialize
from nightaudit.warehouse import Extract, HotelData, Warehouse, catalog

BOOKINGS_WITH_HOTEL_NAMES = """
SELECT b.booking_id, b.hotel_id, b.booking_channel, b.checkin_date, b.total_amount, h.hotel_name
FROM bronze_bookings_raw b LEFT JOIN silver_hotels h ON h.hotel_id = trim(b.hotel_id)
"""


def silver_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid hotels, deduplicated to the version with the most rooms."""
    return _build_and_read_silver(Extract(spark, folder), HOTELS)


def silver_room_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid room types of clean hotels, deduplicated to the version with the highest rate."""
    return _build_and_read_silver(Extract(spark, folder), ROOM_TYPES)


def silver_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each booking, normalised and repaired, if it is valid and its hotel is clean."""
    return _build_and_read_silver(Extract(spark, folder), BOOKINGS)


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each payment, if it is valid and its booking is clean."""
    return _build_and_read_silver(Extract(spark, folder), PAYMENTS)


def silver_room_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid daily room counts of clean hotels within the reporting window, including duplicates."""
    return _build_and_read_silver(Extract(spark, folder), ROOM_INVENTORY)


def rejects_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Return hotels quarantined for a missing id, a disallowed city or an invalid room count."""
    return _build_and_read_rejects(Extract(spark, folder), HOTELS)


def rejects_room_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return room types quarantined for an unmatched hotel, a missing id, a disallowed type or an out-of-range rate."""
    return _build_and_read_rejects(Extract(spark, folder), ROOM_TYPES)


def rejects_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return bookings quarantined for an unmatched hotel, a missing id, or an invalid label, date or amount."""
    return _build_and_read_rejects(Extract(spark, folder), BOOKINGS)


def rejects_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments quarantined for an unmatched booking, a missing id, a disallowed status or a negative amount."""
    return _build_and_read_rejects(Extract(spark, folder), PAYMENTS)


def rejects_room_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return inventory rows quarantined for an unmatched hotel, a date outside the window or invalid counts."""
    return _build_and_read_rejects(Extract(spark, folder), ROOM_INVENTORY)


def reject_table_append(
    spark: SparkSession, folder: str, at: datetime = datetime(2026, 9, 1, 2)
) -> DataFrame:
    """Return the folder's reject history, without ``row_data``, after appending one run at the given time."""
    data = Extract(spark, folder)
    warehouse = Warehouse.temporary(spark)
    warehouse.rejects.adopt(data.reject_history())
    warehouse.rejects.append(
        union_by_name(map(data.reject_records, ENTITIES)),
        warehouse.run_log.start_run(at),
    )
    return warehouse.reject_history().drop("row_data")


def gold_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return booking counts, confirmed revenue and revenue per confirmed booking for each check-in month."""
    table = Warehouse.temporary(spark).monthly_revenue
    table.replace(gold.monthly_revenue(Extract(spark, folder).bookings))
    return table.read()


def gold_monthly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Return occupied rooms, available rooms and the occupancy rate for each month."""
    table = Warehouse.temporary(spark).monthly_occupancy
    table.replace(gold.monthly_occupancy(Extract(spark, folder).inventory))
    return table.read()


def gold_dashboard_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard of bookings, cancellation rate, revenue, ADR, occupancy and RevPAR, ordered by month."""
    return (
        _build_warehouse_with_dashboard(Extract(spark, folder))
        .dashboard.read()
        .orderBy("month")
    )


def refresh_with_settings(
    spark: SparkSession,
    folder: str,
    cities: Sequence[str] = Rules.cities,
    window: tuple[date, date] = Rules.window,
) -> DataFrame:
    """Build the dashboard for the given cities and reporting window, using defaults for all other rules."""
    data = Extract(spark, folder, Rules(cities=cities, window=window))
    return _build_warehouse_with_dashboard(data).dashboard.read().orderBy("month")


def winter_dashboard_with_pune(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard for October 2025 to January 2026, including Pune, using only configuration overrides."""
    return refresh_with_settings(
        spark, folder, (*Rules.cities, "Pune"), (date(2025, 10, 1), date(2026, 1, 31))
    )


def dashboard_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dashboard to a single CSV file and read it back, numbering the records in file order."""
    warehouse = _build_warehouse_with_dashboard(Extract(spark, folder))
    output_path = f"{warehouse.root}/exports/dashboard_monthly.csv"
    steps.export_dashboard(warehouse, output_path)
    record_no = (F.monotonically_increasing_id() + 1).cast(INT).alias("record_no")
    return read_csv(spark, output_path, DASHBOARD).select(record_no, "*")


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver step and return row counts for each table and the run's rejects, with the logged message."""
    counts = steps.build_silver(Warehouse.temporary(spark, Extract(spark, folder)))
    rows = [
        (name, count, steps.format_row_counts(counts)) for name, count in counts.items()
    ]
    return literal_frame(
        spark, rows, build_schema(table_name=TEXT, row_count=BIGINT, message=TEXT)
    )


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gold step and return the saved reconciliation of the stored revenue table against stored silver."""
    warehouse = Warehouse.temporary(spark, Extract(spark, folder))
    steps.rebuild_tables(warehouse, HOTELS)
    steps.rebuild_tables(warehouse, BOOKINGS, ROOM_INVENTORY)
    return steps.build_gold(warehouse)


def refresh_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Check idempotency by building twice, returning each table's row counts and the rows lost in the rerun."""
    warehouse = Warehouse.temporary(spark, Extract(spark, folder))

    def build_tables() -> dict[str, DataFrame]:
        run = warehouse.run_log.start_run()
        steps.build_silver(warehouse, run)
        steps.build_gold(warehouse, run)
        return (
            warehouse.tables([*catalog.SILVER.values(), *catalog.GOLD])
            | warehouse.audit_tables()
        )

    first_snapshot = build_tables()
    return compare_tables(first_snapshot, build_tables())


def _build_and_read_silver(data: HotelData, entity: Entity) -> DataFrame:
    table = Warehouse.temporary(data.spark).silver(entity)
    table.replace(data.clean(entity))
    return table.read()


def _build_and_read_rejects(data: HotelData, entity: Entity) -> DataFrame:
    warehouse = Warehouse.temporary(data.spark)
    run = warehouse.run_log.start_run()
    warehouse.rejects.append(data.reject_records(entity), run)
    return rejects.parse_reject_records(entity, warehouse.rejects.of_run(run))


def _build_warehouse_with_dashboard(data: HotelData) -> Warehouse:
    warehouse = Warehouse.temporary(data.spark)
    revenue = gold.monthly_revenue(data.bookings)
    occupancy = gold.monthly_occupancy(data.inventory)
    warehouse.dashboard.replace(gold.dashboard(revenue, occupancy))
    return warehouse
