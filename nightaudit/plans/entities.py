"""Cleaning, validation and quarantine rules for the five source tables.

Validation and quarantine rules are deliberately separate. ``checks`` apply to cleaned, deduplicated rows, and a null
fails them. ``violations`` apply to every raw row, and a null does not trigger them. A row can therefore be both
accepted and quarantined (a ``Pending`` booking), or neither (a stay of 31 nights).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightaudit import schemas
from nightaudit.functions.text import (
    LabelMapping,
    blank_to_null,
    title_case,
    title_or_null,
)
from nightaudit.rules import Rules

CONFIRMED = "Confirmed"
CANCELLED = "Cancelled"

# Map source spellings to canonical booking labels, with a default for unrecognised values.
BOOKING_LABELS = {
    "booking_channel": LabelMapping(
        {
            "ota": "OTA",
            "online travel agents": "OTA",
            "direct": "Direct",
            "corporate": "Corporate",
        },
        default="Other",
    ),
    "market_segment": LabelMapping(
        {"leisure": "Leisure", "corporate": "Corporate", "group": "Group"},
        default="Leisure",
    ),
    "booking_status": LabelMapping(
        {"confirmed": CONFIRMED, "cancelled": CANCELLED}, default=CONFIRMED
    ),
}


@dataclass(frozen=True, eq=False, kw_only=True)
class Entity:
    """Schema and rules for transforming a raw table into a clean table.

    If ``key`` is set, rows with a blank key are dropped and the rest are deduplicated, keeping the highest ``ranked_by``.
    If ``parent`` is set, rows must reference its clean table through a foreign key with the same name as its key.
    """

    name: str
    schema: StructType
    key: str | None = None
    ranked_by: str | None = None
    parent: Entity | None = None
    cleaning: Callable[[], dict[str, Column]]
    checks: Callable[[Rules], dict[str, Column]]
    violations: Callable[[Rules], list[Column]]
    reject_reason: str

    @property
    def dataset(self) -> str:
        """The name of the raw table and its source file."""
        return f"{self.name}_raw"


def _is_out_of_range(column: str, bounds: tuple) -> Column:
    return ~F.col(column).between(*bounds)


def _is_unknown_label(column: str, labels: tuple[str, ...]) -> Column:
    # The exact match short-circuits for most rows, avoiding the case conversion.
    return ~(F.col(column).isin(*labels) | title_case(column).isin(*labels))


def _repaired_nights() -> Column:
    raw_nights = F.col("nights")
    return F.when(raw_nights > 0, raw_nights).otherwise(
        F.datediff("checkout_date", "checkin_date")
    )


HOTELS = Entity(
    name="hotels",
    schema=schemas.HOTELS,
    key="hotel_id",
    ranked_by="total_rooms",
    cleaning=lambda: {
        "hotel_id": F.trim("hotel_id"),
        "hotel_name": blank_to_null("hotel_name"),
        "city": title_or_null("city"),
    },
    checks=lambda rules: {
        "city": F.col("city").isin(*rules.cities),
        "total_rooms": F.col("total_rooms").between(*rules.total_rooms),
    },
    violations=lambda rules: [
        _is_unknown_label("city", rules.cities),
        _is_out_of_range("total_rooms", rules.total_rooms),
    ],
    reject_reason="INVALID_HOTEL_FIELDS",
)

ROOM_TYPES = Entity(
    name="room_types",
    schema=schemas.ROOM_TYPES,
    key="room_type_id",
    ranked_by="base_rate",
    parent=HOTELS,
    cleaning=lambda: {
        "room_type_id": F.trim("room_type_id"),
        "hotel_id": F.trim("hotel_id"),
        "room_type": title_or_null("room_type"),
    },
    checks=lambda rules: {
        "room_type": F.col("room_type").isin(*rules.room_types),
        "base_rate": F.col("base_rate").between(*rules.base_rate),
    },
    violations=lambda rules: [
        _is_unknown_label("room_type", rules.room_types),
        _is_out_of_range("base_rate", rules.base_rate),
    ],
    reject_reason="INVALID_ROOMTYPE_OR_FK",
)

BOOKINGS = Entity(
    name="bookings",
    schema=schemas.BOOKINGS,
    key="booking_id",
    ranked_by="booking_date",
    parent=HOTELS,
    cleaning=lambda: {
        "booking_id": F.trim("booking_id"),
        "hotel_id": F.trim("hotel_id"),
        "city": title_or_null("city"),
        "room_type": title_or_null("room_type"),
        "nights": _repaired_nights(),
        **{
            column: labels.normalised(column)
            for column, labels in BOOKING_LABELS.items()
        },
    },
    checks=lambda rules: {
        "city": F.col("city").isin(*rules.cities),
        "room_type": F.col("room_type").isin(*rules.room_types),
        "checkin_window": F.col("checkin_date").between(*rules.window),
        "date_order": F.col("checkout_date") >= F.col("checkin_date"),
        "nights": F.col("nights").between(*rules.nights),
        "price": F.col("room_price_per_night").between(*rules.nightly_price),
        "total_amount": F.col("total_amount") >= 0,
    },
    violations=lambda rules: [
        _is_unknown_label("city", rules.cities),
        _is_unknown_label("room_type", rules.room_types),
        _is_unknown_label("booking_status", (CONFIRMED, CANCELLED)),
        _is_out_of_range("checkin_date", rules.window),
        F.col("checkout_date") < F.col("checkin_date"),
        F.col("room_price_per_night") < rules.nightly_price[0],
        F.col("total_amount") < 0,
    ],
    reject_reason="INVALID_BOOKING_OR_FK",
)

PAYMENTS = Entity(
    name="payments",
    schema=schemas.PAYMENTS,
    key="payment_id",
    ranked_by="payment_date",
    parent=BOOKINGS,
    cleaning=lambda: {
        "payment_id": F.trim("payment_id"),
        "booking_id": F.trim("booking_id"),
        "payment_status": title_case("payment_status"),
    },
    checks=lambda rules: {
        "payment_status": F.col("payment_status").isin(*rules.payment_statuses),
        "paid_amount": F.col("paid_amount") >= 0,
    },
    violations=lambda rules: [
        _is_unknown_label("payment_status", rules.payment_statuses),
        F.col("paid_amount") < 0,
    ],
    reject_reason="INVALID_PAYMENT_OR_FK",
)

ROOM_INVENTORY = Entity(
    name="room_inventory",
    schema=schemas.ROOM_INVENTORY,
    parent=HOTELS,
    cleaning=lambda: {"hotel_id": F.trim("hotel_id")},
    checks=lambda rules: {
        "date": F.col("date").between(*rules.window),
        "available_rooms": F.col("available_rooms").between(*rules.available_rooms),
        "occupied_rooms": F.col("occupied_rooms").between(0, F.col("available_rooms")),
    },
    violations=lambda rules: [
        _is_out_of_range("date", rules.window),
        F.col("available_rooms") < rules.available_rooms[0],
        _is_out_of_range("occupied_rooms", (0, F.col("available_rooms"))),
    ],
    reject_reason="INVALID_INVENTORY_OR_FK",
)

# In load order, which also puts every parent before its children.
ENTITIES = (HOTELS, ROOM_TYPES, BOOKINGS, PAYMENTS, ROOM_INVENTORY)
