"""Test the data quality audits on small inputs with hand-computed expected results."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from nightaudit import Rules
from nightaudit.quality import bookings, identity, inventory, queries
from nightaudit.schemas import BOOKINGS, HOTELS, ROOM_INVENTORY
from tests.rows import (
    to_row_multiset,
    booking,
    make_df,
    hotel,
    payment,
    room_count,
    write_extract,
)


@pytest.fixture
def hotels(spark):
    return make_df(spark, HOTELS, [hotel(), hotel(hotel_id="H2")])


@pytest.fixture(scope="module")
def extract(tmp_path_factory):
    tables = {
        "hotels_raw": [hotel(), hotel(hotel_id="dropped", city=None)],
        "bookings_raw": [
            booking(),
            booking(booking_status="Pending"),
            booking(booking_id="B2", hotel_id=" dropped"),
            booking(booking_id=None, hotel_id="unheard of"),
        ],
        "payments_raw": [payment(booking_id="B2", payment_status="Failed")],
        "room_inventory_raw": [
            room_count(hotel_id="dropped"),
            room_count(hotel_id=None),
        ],
    }
    return write_extract(tmp_path_factory.mktemp("extract"), tables)


def test_non_rejected_row_is_kept_when_duplicates_are_identical_after_cleaning(
    spark, extract
):
    dispositions_df = queries.row_disposition_audit(spark, extract).filter(
        "dataset = 'bookings_raw'"
    )
    expected = [
        ("kept", False, 1),
        ("lost_duplicate", True, 1),
        ("invalid", True, 1),
        ("no_key", True, 1),
    ]
    assert to_row_multiset(dispositions_df, "fate", "rejected", "row_count") == Counter(
        expected
    )


def test_orphan_keys_are_classified_by_cause(spark, extract):
    assert to_row_multiset(
        queries.orphan_keys(spark, extract), "parent_key", "cause"
    ) == {
        ("dropped", "parent_dropped"): 2,
        ("B2", "parent_dropped"): 1,
        ("unheard of", "parent_unknown"): 1,
        ("", "no_key"): 1,
    }


def test_dropped_hotel_cascades_to_bookings_payments_and_inventory(
    spark, extract, join_settings
):
    assert to_row_multiset(queries.hotel_loss_cascade(spark, extract)) == {
        ("dropped", 1, 3000, 1, 1): 1
    }


def test_duplicate_summary_flags_valid_version_dropped_by_null_date_tiebreak(
    spark, hotels, join_settings
):
    rows = [
        booking(booking_date=None, **overrides)
        for overrides in ({}, {"city": "DELHI "}, {"total_amount": -1})
    ]
    assert to_row_multiset(
        bookings.summarize_duplicates(make_df(spark, BOOKINGS, rows), hotels, Rules())
    ) == {("B1", 3, 2, 2, False, True): 1}


def test_repair_impact_accepts_status_and_nights_from_different_duplicates(
    spark, hotels
):
    rows = [
        booking(nights=None),
        booking(booking_status=None),
        booking(booking_id="B2", nights=0, booking_status="?"),
    ]
    impact_df = bookings.measure_repair_impact(
        make_df(spark, BOOKINGS, rows), hotels, Rules()
    )
    assert to_row_multiset(impact_df) == {(date(2025, 8, 1), 2, 1, 1, 3000, 3000): 1}


def test_date_gaps_include_both_ends_of_the_window(spark, hotels):
    inventory_df = make_df(
        spark,
        ROOM_INVENTORY,
        [room_count(date=date(2025, 8, day)) for day in (2, 2, 3, 6)],
    )
    gaps_df = inventory.find_date_gaps(
        inventory_df, hotels, (date(2025, 8, 1), date(2025, 8, 9))
    )
    expected = [("H1", 1, 1), ("H1", 4, 2), ("H1", 7, 3), ("H2", 1, 9)]
    assert to_row_multiset(
        gaps_df, "hotel_id", "day(gap_start)", "gap_days"
    ) == Counter(expected)


def test_hotels_are_clustered_through_renames_but_not_by_blank_names_or_across_cities(
    spark,
):
    id_name_pairs = [
        ("C", "Old"),
        ("B", " OLD"),
        ("B", "Ünï"),
        ("A", "üNÏ"),
        ("D", " "),
        ("E", " "),
    ]
    rows = [
        hotel(hotel_id=hotel_id, hotel_name=name) for hotel_id, name in id_name_pairs
    ]
    rows.append(hotel(hotel_id="F", hotel_name="Old", city="Pune"))
    clusters_df = identity.cluster_hotels(make_df(spark, HOTELS, rows))
    assert to_row_multiset(clusters_df) == Counter(
        [
            *((hotel_id, "A", 3) for hotel_id in "ABC"),
            *((hotel_id, hotel_id, 1) for hotel_id in "DEF"),
        ]
    )
