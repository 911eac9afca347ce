"""Queries that apply an extract's change feeds to its clean tables and revenue, using a temporary warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.functions.dates import timestamp_ntz_literal
from nightaudit.incremental import history
from nightaudit.incremental.batches import apply_batch, update_silver
from nightaudit.incremental.ledger import IncrementalBookingTable
from nightaudit.incremental.revenue import (
    RevenueRollup,
    reconcile_months,
    restate_months,
)
from nightaudit.operators.frames import union_by_name
from nightaudit.operators.joins import lookup_join
from nightaudit.plans import gold, silver
from nightaudit.plans.entities import BOOKINGS, HOTELS
from nightaudit.refresh.steps import build_gold, build_silver, rebuild_tables
from nightaudit.schemas import MONEY_SUM
from nightaudit.warehouse import Extract, Warehouse, catalog

BATCH_BOUNDARIES = (datetime(2025, 9, 1), datetime(2025, 11, 1))
OPEN_MONTHS = (date(2025, 10, 1), date(2025, 11, 1))


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard with payment counts and reconciled revenue after the initial build and each feed batch."""
    data = Extract(spark, folder)
    warehouse = Warehouse.temporary(spark, data)
    build_silver(warehouse)
    build_gold(warehouse)
    snapshots = [_get_dashboard_with_checks(warehouse, 0)]
    for hotels, bookings in zip(
        _split_into_batches(data.hotel_feed()),
        _split_into_batches(data.booking_feed()),
        strict=True,
    ):
        apply_batch(warehouse, hotels, bookings)
        snapshots.append(_get_dashboard_with_checks(warehouse, len(snapshots)))
    return union_by_name(snapshots)


def bookings_recheck(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver bookings after merging three batches of late and corrected hotels and replaying the second."""
    data = Extract(spark, folder)
    booking_table = _init_booking_table(data)
    first, second, third = _split_into_batches(data.hotel_feed())
    for batch in (first, second, third, second):
        update_silver(booking_table.warehouse, hotels=batch)
    return booking_table.bookings()


def bookings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver bookings after merging the booking feed in three batches and replaying the second."""
    data = Extract(spark, folder)
    booking_table = _init_booking_table(data)
    first, second, third = _split_into_batches(data.booking_feed())
    for batch in (first, second, third, second):
        booking_table.merge(batch)
    return booking_table.bookings()


def hotel_revenue_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored revenue per hotel and month, updated incrementally after each feed batch."""
    data = Extract(spark, folder)
    rollup = RevenueRollup(_init_booking_table(data), catalog.LIVE_HOTEL_REVENUE)
    rollup.catch_up()
    for batch in _split_into_batches(data.booking_feed()):
        rollup.ledger.merge(batch)
        rollup.catch_up()
    return rollup.read()


def bookings_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bookings that the feed inserts, updates or deletes, with their revenue delta."""
    data = Extract(spark, folder)
    return history.diff_incoming_bookings(
        data.raw(BOOKINGS), data.booking_feed(), data.hotels, data.rules
    )


def gold_month_backfill(
    spark: SparkSession, folder: str, months: Sequence[date] = OPEN_MONTHS
) -> DataFrame:
    """Return the revenue table with the given months backfilled to include the feed and closed months unchanged."""
    data = Extract(spark, folder)
    warehouse = _build_baseline_warehouse(data)
    restate_months(warehouse, _clean_bookings_with_feed(data), months)
    return warehouse.monthly_revenue.read()


def reconcile_stale_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return a monthly reconciliation of the stale revenue table against bookings that include the feed."""
    data = Extract(spark, folder)
    return reconcile_months(
        _build_baseline_warehouse(data), _clean_bookings_with_feed(data)
    )


def booking_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each booking with its effective date range (SCD Type 2)."""
    return history.versions(_union_raw_with_feed(Extract(spark, folder)))


def _get_dashboard_with_checks(warehouse: Warehouse, batch_number: int) -> DataFrame:
    booking_payments = lookup_join(
        warehouse.payments, warehouse.bookings, "booking_id", how="inner"
    )
    payment_counts = booking_payments.groupBy(gold.checkin_month()).agg(
        F.count("*").alias("payment_count")
    )
    reconciled_revenue = (
        warehouse.reconciliation.read()
        .filter("check_name = 'revenue_check'")
        .first()
        .silver_value
    )
    dashboard = (
        warehouse.dashboard.read()
        .join(payment_counts, "month", "left")
        .fillna(0, "payment_count")
    )
    revenue_col = F.lit(reconciled_revenue).cast(MONEY_SUM).alias("reconciled_revenue")
    return dashboard.select(F.lit(batch_number).alias("batch"), "*", revenue_col)


def _split_into_batches(feed: DataFrame) -> list[DataFrame]:
    batches, remaining = [], feed
    for boundary in BATCH_BOUNDARIES:
        is_before_boundary = F.col("received_at") < timestamp_ntz_literal(boundary)
        batches.append(remaining.filter(is_before_boundary))
        remaining = remaining.filter(~is_before_boundary)
    return [*batches, remaining]


def _init_booking_table(data: Extract) -> IncrementalBookingTable:
    warehouse = Warehouse.temporary(data.spark, data)
    rebuild_tables(warehouse, HOTELS)
    rebuild_tables(warehouse, BOOKINGS)
    return IncrementalBookingTable(warehouse)


def _build_baseline_warehouse(data: Extract) -> Warehouse:
    warehouse = Warehouse.temporary(data.spark)
    warehouse.monthly_revenue.replace(gold.monthly_revenue(data.bookings))
    return warehouse


def _union_raw_with_feed(data: Extract) -> DataFrame:
    return data.raw(BOOKINGS).union(data.booking_feed().to(BOOKINGS.schema))


def _clean_bookings_with_feed(data: Extract) -> DataFrame:
    return silver.clean_table(
        BOOKINGS, _union_raw_with_feed(data), data.hotels, data.rules
    )
