"""Propagate a batch of changed hotels and bookings through silver to the reconciled dashboard."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.incremental.ledger import (
    IncrementalBookingTable,
    ChildTable,
    IncrementalTable,
)
from nightaudit.incremental.revenue import RevenueRollup
from nightaudit.plans import gold
from nightaudit.plans.entities import HOTELS, PAYMENTS, ROOM_INVENTORY, ROOM_TYPES
from nightaudit.refresh.steps import publish_reports
from nightaudit.session import run_concurrently
from nightaudit.sources.tables import DELETED_COLUMN
from nightaudit.warehouse import Warehouse, catalog
from nightaudit.warehouse.run_log import APPLY_BATCH


def apply_batch(
    warehouse: Warehouse,
    hotels: DataFrame | None = None,
    bookings: DataFrame | None = None,
) -> DataFrame:
    """Update silver and gold to match a full rebuild with these raw rows added, and return the saved reconciliation.

    The batch is logged as its own run. This is idempotent: reapplying a batch changes nothing, and retrying a failed
    one completes it.
    """
    with warehouse.run_log.step(
        warehouse.run_log.start_run(), APPLY_BATCH
    ) as log_entry:
        update_silver(warehouse, hotels, bookings)
        revenue = RevenueRollup(
            IncrementalBookingTable(warehouse), catalog.MONTHLY_REVENUE
        )
        run_concurrently(
            warehouse.spark, [revenue.catch_up, partial(_update_occupancy, warehouse)]
        )
        publish_reports(warehouse)
        log_entry.message = "Merged the batch into silver and brought gold and the reconciliation report up to date"
    return warehouse.reconciliation.read()


def update_silver(
    warehouse: Warehouse,
    hotels: DataFrame | None = None,
    bookings: DataFrame | None = None,
) -> None:
    """Merge raw hotels and bookings into silver, cascading inserts and deletes to child tables. Gold is unchanged."""

    def update_bookings() -> None:
        booking_table = IncrementalBookingTable(warehouse)
        booking_table.recheck()
        if bookings is not None:
            booking_table.merge(bookings)
        ChildTable(warehouse, PAYMENTS).recheck()

    if hotels is not None:
        IncrementalTable(warehouse, HOTELS).merge(hotels)
    recheck_tasks = [
        ChildTable(warehouse, entity).recheck for entity in (ROOM_TYPES, ROOM_INVENTORY)
    ]
    run_concurrently(warehouse.spark, [update_bookings, *recheck_tasks])


def _update_occupancy(warehouse: Warehouse) -> None:
    """Update monthly occupancy totals by adding inserted inventory rows and subtracting deleted ones."""
    occupancy = warehouse.monthly_occupancy
    inventory = warehouse.silver(ROOM_INVENTORY)
    applied_version = occupancy.follows()
    latest_version = inventory.version_number()
    if applied_version == latest_version:
        return
    changes = inventory.changes_since(applied_version)
    if changes is None:
        room_counts = inventory.read()
    else:
        room_cols = ["occupied_rooms", "available_rooms"]
        deltas = changes.selectExpr(
            "date",
            *(f"if({DELETED_COLUMN}, -{name}, {name}) AS {name}" for name in room_cols),
        )
        room_counts = deltas.union(occupancy.read().select("month", *room_cols))
    totals = gold.monthly_occupancy(room_counts)
    if warehouse.rules.available_rooms[0] > 0:
        occupancy.replace(
            totals.filter(F.col("available_rooms") > 0), follows=latest_version
        )
    else:
        # If the rules allow zero available rooms, totals cannot show whether a month still has rows, so recompute.
        occupancy.replace(
            gold.monthly_occupancy(inventory.read()), follows=latest_version
        )
