"""The name, schema and write strategy of every warehouse table except the reject table and the run log.

A table named ``layer.name`` is stored in the folder ``layer/name`` under the warehouse root.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Generic, TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructType

from nightaudit import schemas
from nightaudit.plans.entities import (
    BOOKINGS,
    ENTITIES,
    HOTELS,
    PAYMENTS,
    ROOM_INVENTORY,
    ROOM_TYPES,
    Entity,
)
from nightaudit.schemas import BIGINT, build_schema, get_column_types
from nightaudit.sources.tables import (
    AppendTable,
    BatchTable,
    GroupedTable,
    KeyedTable,
    SnapshotTable,
    Table,
)

T = TypeVar("T", bound=Table)


@dataclass(frozen=True)
class CatalogEntry(Generic[T]):
    name: str
    open_at: Callable[[SparkSession, str], T]

    @property
    def folder(self) -> str:
        return self.name.replace(".", "/")


def _snapshot_entry(name: str, schema: StructType) -> CatalogEntry[SnapshotTable]:
    return CatalogEntry(name, partial(SnapshotTable, schema=schema))


def _keyed_entry(
    name: str, schema: StructType, *keys: str, **hidden: DataType
) -> CatalogEntry[KeyedTable]:
    return CatalogEntry(
        name,
        partial(KeyedTable, schema=schema, keys=keys, hidden=build_schema(**hidden)),
    )


def _parent_grouped_entry(entity: Entity) -> CatalogEntry[KeyedTable]:
    return CatalogEntry(
        f"silver.{entity.name}",
        partial(GroupedTable, schema=entity.schema, keys=[entity.parent.key]),
    )


def _append_entry(name: str, schema: StructType) -> CatalogEntry[AppendTable]:
    return CatalogEntry(name, partial(AppendTable, schema=schema))


def _batch_entry(name: str, schema: StructType) -> CatalogEntry[BatchTable]:
    return CatalogEntry(name, partial(BatchTable, schema=schema))


# Built by the refresh. Incremental updates and streaming jobs write to these same silver tables.
BRONZE = {
    entity: _snapshot_entry(f"bronze.{entity.dataset}", entity.schema)
    for entity in ENTITIES
}
SILVER = {
    HOTELS: _keyed_entry("silver.hotels", schemas.HOTELS, HOTELS.key),
    ROOM_TYPES: _parent_grouped_entry(ROOM_TYPES),
    BOOKINGS: _keyed_entry(
        "silver.bookings",
        schemas.BOOKINGS,
        BOOKINGS.key,
        replaced=schemas.REVENUE_CONTRIBUTION,
    ),
    PAYMENTS: _parent_grouped_entry(PAYMENTS),
    ROOM_INVENTORY: _parent_grouped_entry(ROOM_INVENTORY),
}
MONTHLY_REVENUE = _keyed_entry(
    "gold.agg_monthly_revenue", schemas.MONTHLY_REVENUE, "month"
)
MONTHLY_OCCUPANCY = _snapshot_entry(
    "gold.agg_occupancy_monthly", schemas.MONTHLY_OCCUPANCY
)
DASHBOARD = _snapshot_entry("gold.dashboard_monthly", schemas.DASHBOARD)
RECONCILIATION = _snapshot_entry("reports.reconciliation", schemas.RECONCILIATION)
GOLD = (MONTHLY_REVENUE, MONTHLY_OCCUPANCY, DASHBOARD)

# Built from a table of landed files.
LANDED = {
    entity: _snapshot_entry(
        f"bronze.landed_{entity.dataset}",
        build_schema(file_id=BIGINT, **get_column_types(entity.schema)),
    )
    for entity in ENTITIES
}

# Maintained by incremental updates.
LIVE_REVENUE = _keyed_entry(
    "gold.live_monthly_revenue", schemas.MONTHLY_REVENUE, "month"
)
LIVE_HOTEL_REVENUE = _keyed_entry(
    "gold.live_hotel_revenue", schemas.HOTEL_REVENUE, "hotel_id", "month"
)
MONTHLY_RECONCILIATION = _snapshot_entry(
    "reports.monthly_reconciliation", schemas.MONTHLY_RECONCILIATION
)

# Maintained by streaming jobs.
INGESTED = {
    entity: _batch_entry(f"bronze.streamed_{entity.dataset}", entity.schema)
    for entity in ENTITIES
}
MESSAGES = _append_entry("bronze.booking_messages", schemas.MESSAGES)
PAYMENT_LINKS = _keyed_entry(
    "silver.payment_links", schemas.PAYMENT_LINKS, "booking_id", "payment_id"
)
MATCHABLE_STAYS = _keyed_entry(
    "silver.matchable_stays", schemas.MATCHABLE_STAYS, "booking_id"
)
MATCHED_PAYMENTS = _keyed_entry(
    "silver.matched_payments", schemas.MATCHED_PAYMENTS, "payment_id"
)
CITY_OCCUPANCY = _snapshot_entry("gold.weekly_city_occupancy", schemas.CITY_OCCUPANCY)
REJECTED_MESSAGES = _batch_entry("audit.rejected_messages", schemas.REJECTED_MESSAGES)
FEED_LATENESS = _keyed_entry("audit.feed_lateness", schemas.FEED_LATENESS, "hour_start")
INCIDENTS = _keyed_entry(
    "audit.failure_incidents", schemas.INCIDENTS, "step", "dataset", "first_failed_at"
)

ALL = (
    *BRONZE.values(),
    *SILVER.values(),
    *GOLD,
    RECONCILIATION,
    *LANDED.values(),
    LIVE_REVENUE,
    LIVE_HOTEL_REVENUE,
    MONTHLY_RECONCILIATION,
    *INGESTED.values(),
    MESSAGES,
    PAYMENT_LINKS,
    MATCHABLE_STAYS,
    MATCHED_PAYMENTS,
    CITY_OCCUPANCY,
    REJECTED_MESSAGES,
    FEED_LATENESS,
    INCIDENTS,
)
