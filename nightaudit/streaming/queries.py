"""Queries that backfill each streaming job from an extract into a temporary warehouse and return its target table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightaudit.plans.entities import BOOKINGS, HOTELS, PAYMENTS, ROOM_INVENTORY
from nightaudit.refresh.steps import rebuild_tables
from nightaudit.streaming import intake, monitors
from nightaudit.warehouse import Extract, Warehouse


def _build_warehouse_with_hotels(data: Extract) -> Warehouse:
    warehouse = Warehouse.temporary(data.spark, data)
    rebuild_tables(warehouse, HOTELS)
    return warehouse
