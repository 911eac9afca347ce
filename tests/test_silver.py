"""Tests for silver cleaning and quarantine. The two are independent, so a row can be kept, rejected, both or neither."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from nightaudit.plans import rejects, silver
from nightaudit.plans.entities import (
    BOOKINGS,
    HOTELS,
    PAYMENTS,
    ROOM_INVENTORY,
    ROOM_TYPES,
)
from nightaudit.rules import Rules
from tests.awkward import generate_edge_case_rows
from tests.rows import (
    to_row_multiset,
    booking,
    make_df,
    hotel,
    payment,
    room_count,
    room_type,
)

KEPT = (1, 0)
REJECTED = (0, 1)
BOTH = (1, 1)
NEITHER = (0, 0)
CASES = {
    "padded id and odd case": (
        HOTELS,
        [hotel(hotel_id=" H1 ", city="dELHI", total_rooms=10)],
        KEPT,
    ),
    "too many rooms": (HOTELS, [hotel(total_rooms=501)], REJECTED),
    "blank id": (HOTELS, [hotel(hotel_id=" ")], REJECTED),
    "blank city": (HOTELS, [hotel(city=" ")], REJECTED),
    "null city": (HOTELS, [hotel(city=None)], NEITHER),
    "invalid winner promotes no runner-up": (
        HOTELS,
        [hotel(), hotel(total_rooms=900)],
        REJECTED,
    ),
    "valid loser leaves no record": (HOTELS, [hotel(), hotel(total_rooms=200)], KEPT),
    "rate below the floor": (ROOM_TYPES, [room_type(base_rate="999.99")], REJECTED),
    "hotel id in another case": (ROOM_TYPES, [room_type(hotel_id="h1")], REJECTED),
    "same-day stay without nights": (
        BOOKINGS,
        [booking(checkout_date="2025-08-10", nights=0)],
        NEITHER,
    ),
    "same-day stay with nights": (
        BOOKINGS,
        [booking(checkout_date="2025-08-10", nights=2)],
        KEPT,
    ),
    "too many nights": (BOOKINGS, [booking(nights=31)], NEITHER),
    "price above the ceiling": (
        BOOKINGS,
        [booking(room_price_per_night="100000.01")],
        NEITHER,
    ),
    "price below the floor": (
        BOOKINGS,
        [booking(room_price_per_night="499.99")],
        REJECTED,
    ),
    "check-in before the window": (
        BOOKINGS,
        [booking(checkin_date="2025-06-30")],
        REJECTED,
    ),
    "check-out after the window": (
        BOOKINGS,
        [booking(checkin_date="2025-12-31", checkout_date="2026-01-02")],
        KEPT,
    ),
    "unknown status": (BOOKINGS, [booking(booking_status="Canceled")], BOTH),
    "null status and booking date": (
        BOOKINGS,
        [booking(booking_status=None, booking_date=None)],
        KEPT,
    ),
    "city other than the hotel's": (BOOKINGS, [booking(city="Chennai")], KEPT),
    "null hotel": (BOOKINGS, [booking(hotel_id=None)], REJECTED),
    "booking not in silver": (PAYMENTS, [payment(booking_id="B2")], REJECTED),
    "null amount": (PAYMENTS, [payment(paid_amount=None)], NEITHER),
    "null payment date": (PAYMENTS, [payment(payment_date=None)], KEPT),
    "repeated room counts": (ROOM_INVENTORY, [room_count()] * 2, (2, 0)),
    "repeated bad room counts": (
        ROOM_INVENTORY,
        [room_count(occupied_rooms=101)] * 2,
        (0, 2),
    ),
    "too many available rooms": (
        ROOM_INVENTORY,
        [room_count(available_rooms=1001)],
        NEITHER,
    ),
}


def make_parent_df(spark, entity):
    clean_rows = {HOTELS: [hotel()], BOOKINGS: [booking()]}
    return (
        make_df(spark, entity.parent.schema, clean_rows[entity.parent])
        if entity.parent
        else None
    )


def run_cleaning(spark, entity, rows, rules=Rules()):
    return silver.clean_table(
        entity,
        make_df(spark, entity.schema, rows),
        make_parent_df(spark, entity),
        rules,
    )


@pytest.mark.parametrize("case", CASES)
def test_row_is_kept_or_rejected(spark, case):
    entity, rows, expected = CASES[case]
    rejected_df = rejects.rejected_rows(
        entity,
        make_df(spark, entity.schema, rows),
        make_parent_df(spark, entity),
        Rules(),
    )
    assert (
        len(run_cleaning(spark, entity, rows).collect()),
        len(rejected_df.collect()),
    ) == expected


def test_booking_nights_are_corrected_and_labels_normalised(spark):
    rows = [
        booking(
            booking_id="1",
            nights=None,
            booking_channel=" online TRAVEL agents",
            booking_status=" cANCELLED",
        ),
        booking(
            booking_id="2",
            nights=-2,
            booking_channel="Online Travel Agent",
            booking_status="Canceled",
        ),
        booking(
            booking_id="3",
            nights=9,
            booking_channel=None,
            market_segment="Aviation",
            booking_status=None,
        ),
    ]
    actual = to_row_multiset(
        run_cleaning(spark, BOOKINGS, rows),
        "nights",
        "booking_channel",
        "market_segment",
        "booking_status",
    )
    assert actual == Counter(
        [
            (3, "OTA", "Leisure", "Cancelled"),
            (3, "Other", "Leisure", "Confirmed"),
            (9, "Other", "Leisure", "Confirmed"),
        ]
    )


def test_deduplication_breaks_ties_by_ascending_code_point_with_nulls_last(spark):
    names = [None, " ", "\U0001f33f", "Ａ"]
    assert to_row_multiset(
        run_cleaning(spark, HOTELS, [hotel(hotel_name=name) for name in names]),
        "hotel_name",
    ) == {("Ａ",): 1}


def test_custom_rules_change_which_rows_are_kept(spark):
    rows = [hotel(city="NEW delhi"), hotel(hotel_id="H2")]
    assert to_row_multiset(
        run_cleaning(spark, HOTELS, rows, Rules(cities=["New Delhi"])), "hotel_id"
    ) == {("H1",): 1}


@pytest.mark.parametrize(
    "entity", [HOTELS, ROOM_TYPES, BOOKINGS, PAYMENTS], ids=lambda entity: entity.name
)
def test_deduplication_is_independent_of_row_order_and_strategy(spark, entity):
    rows = generate_edge_case_rows()[entity.dataset]
    window_deduped_df = silver.deduplicate_by_key(
        entity, silver.normalised(entity, make_df(spark, entity.schema, rows))
    )
    reordered_df = silver.normalised(
        entity, make_df(spark, entity.schema, rows[::-1] * 2).repartition(3)
    )
    min_ranked_row = silver.unpack_ranked_row(
        entity, F.col(entity.key), F.min(silver.ranked_row(entity))
    ).alias("best")
    agg_deduped_df = (
        silver.filter_keyed_rows(entity, reordered_df)
        .groupBy(entity.key)
        .agg(min_ranked_row)
        .select("best.*")
    )
    assert (
        to_row_multiset(agg_deduped_df)
        == to_row_multiset(window_deduped_df)
        == to_row_multiset(silver.deduplicate_by_key(entity, reordered_df))
    )
