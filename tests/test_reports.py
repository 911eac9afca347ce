"""Report tests with hand-calculated results, covering cases where a report's definition could be ambiguous."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nightaudit import Rules
from nightaudit.reports import demand, occupancy, payments, prices, revenue
from nightaudit.schemas import BOOKINGS, HOTELS, PAYMENTS, ROOM_INVENTORY, ROOM_TYPES
from nightaudit.session import session_settings
from tests.rows import (
    to_row_multiset,
    booking,
    make_df,
    hotel,
    generate_bookings,
    payment,
    room_count,
    room_type,
)
from tests.workload import max_shuffle_rows_per_task


@pytest.fixture
def stays(spark):
    return lambda *rows: make_df(spark, BOOKINGS, rows)


@pytest.fixture
def paid(spark):
    return lambda *rows: make_df(spark, PAYMENTS, rows)


def test_rounding_remainder_is_allocated_to_last_night_even_outside_window(stays):
    nightly_df = occupancy.compute_nightly_revenue(
        stays(booking(checkin_date="2025-12-30", total_amount="100.01"))
    )
    expected = [(30, Decimal("33.33")), (31, Decimal("33.33")), (1, Decimal("33.35"))]
    assert to_row_multiset(nightly_df, "day(stay_date)", "room_revenue") == Counter(
        expected
    )


def test_stay_spanning_month_boundary_counts_in_both_months(spark, stays):
    bookings_df = stays(booking(checkin_date="2025-07-31"))
    inventory_df = make_df(spark, ROOM_INVENTORY, [room_count()])
    july, august = (
        occupancy.compute_room_night_kpis(bookings_df, inventory_df)
        .orderBy("month")
        .collect()
    )
    assert july[1:] == (1, 1000, 1000, None, None, None, None)
    assert august[1:] == (2, 2000, 1000, 100, Decimal("0.02"), 20, Decimal("0.6"))
    assert august.nightly_revpar * august.available_rooms == august.room_revenue


def test_overbooking_uses_max_capacity_and_excludes_checkout_date(spark, stays):
    inventory = [
        room_count(available_rooms=1),
        room_count(available_rooms=2),
        room_count(date="2025-08-13"),
    ]
    overbooking_df = occupancy.compute_overbooking(
        stays(*[booking()] * 3), make_df(spark, ROOM_INVENTORY, inventory)
    )
    assert to_row_multiset(
        overbooking_df, "day(stay_date)", "rooms_booked", "overbooked_by"
    ) == Counter([(10, 3, 1), (13, 0, 0)])


def test_missing_days_do_not_extend_rolling_window(spark):
    inventory = [
        room_count(date=date(2025, 8, day), occupied_rooms=day * 10)
        for day in (1, 7, 8)
    ]
    rolling_df = occupancy.compute_rolling_weekly_occupancy(
        make_df(spark, ROOM_INVENTORY, inventory)
    )
    actual = to_row_multiset(
        rolling_df, "day(date)", "occupancy_7d * 100", "days_reported"
    )
    assert actual == Counter([(1, 10, 1), (7, 40, 2), (8, 75, 2)])


def test_market_share_includes_hotels_outside_top_n_and_uses_hotel_city(spark, stays):
    hotels_df = make_df(
        spark, HOTELS, [hotel(hotel_id=hotel_id, city="Mumbai") for hotel_id in "ABCD"]
    )
    top_hotels_df = revenue.rank_top_hotels(
        stays(*(booking(hotel_id=hotel_id) for hotel_id in "DCBA")), hotels_df, count=2
    )
    expected = [("Mumbai", 1, "A", 0.25), ("Mumbai", 2, "B", 0.25)]
    assert to_row_multiset(
        top_hotels_df, "city", "revenue_rank", "hotel_id", "city_share"
    ) == Counter(expected)


def test_revenue_growth_fills_missing_months_and_is_null_after_empty_month(
    spark, stays
):
    monthly_rows = (
        revenue.compute_revenue_growth(
            stays(booking()), make_df(spark, HOTELS, [hotel()]), Rules.window
        )
        .orderBy("month")
        .collect()
    )
    assert [row.revenue_to_date for row in monthly_rows] == [0] + [3000] * 5
    assert [row.growth_rate for row in monthly_rows] == [
        None,
        None,
        -1,
        None,
        None,
        None,
    ]


def test_booking_made_after_checkin_counts_only_in_share_denominator(stays):
    booking_dates = ["2025-08-03", "2025-08-11", None]
    pace_df = demand.compute_booking_pace(
        stays(*(booking(booking_date=day) for day in booking_dates)),
        checkpoints=[8, 7, 0],
    )
    actual = to_row_multiset(pace_df, "days_before", "revenue_held", "share_held")
    assert actual == Counter([(8, 0, 0), (7, 3000, 0.5), (0, 3000, 0.5)])


def test_duplicate_room_type_does_not_double_count_bookings(spark, stays):
    room_types_df = make_df(
        spark, ROOM_TYPES, [room_type(base_rate=1000), room_type(base_rate=2000)]
    )
    bookings_df = stays(
        booking(),
        booking(nights=1, room_price_per_night=2000),
        booking(room_type="Family"),
    )
    actual = to_row_multiset(
        prices.compare_to_list_rates(bookings_df, room_types_df),
        "bookings",
        "achieved_rate",
        "below_base",
        "rate_gap",
    )
    assert actual == Counter([(2, 1250, 1, -750), (1, 1000, None, None)])


@pytest.mark.parametrize(("extra", "expected"), [([1400, 1401], [1401]), ([9000], [])])
def test_outlier_requires_price_strictly_beyond_fence_and_min_group_size_of_eight(
    stays, extra, expected
):
    bookings_df = stays(
        *(
            booking(room_price_per_night=price)
            for price in [1000] * 3 + [1100] * 3 + extra
        )
    )
    assert [
        row.room_price_per_night
        for row in prices.find_price_outliers(bookings_df).collect()
    ] == expected


def test_recovery_is_first_payment_on_or_after_failure_date(paid):
    failure_dates = {
        "F1": "2025-08-01",
        "F2": "2025-08-02",
        "F3": "2025-08-03",
        "F4": None,
    }
    rows = [
        payment(payment_id=payment_id, payment_status="Failed", payment_date=day)
        for payment_id, day in failure_dates.items()
    ]
    rows += [
        payment(payment_id="P2"),
        payment(payment_id="P10"),
        payment(payment_id="P0", payment_date=None),
    ]
    actual = to_row_multiset(
        payments.match_payment_recoveries(paid(*rows)),
        "payment_id",
        "recovery_payment_id",
        "days_to_recovery",
    )
    assert actual == Counter(
        [("F1", "P10", 1), ("F2", "P10", 0), ("F3", None, None), ("F4", None, None)]
    )


def test_receivable_is_outstanding_until_final_payment_date(stays, paid):
    instalments_df = paid(
        payment(paid_amount=1000), payment(paid_amount=2000, payment_date="2025-09-14")
    )
    assert to_row_multiset(
        payments.compute_receivables_aging(
            stays(booking()), instalments_df, date(2025, 9, 13)
        )
    ) == {("H1", "31-60", 1, 2000): 1}
    assert (
        to_row_multiset(
            payments.compute_receivables_aging(
                stays(booking()), instalments_df, date(2025, 9, 14)
            )
        )
        == {}
    )


def test_duplicate_charges_exclude_equal_instalments_and_refunded_duplicates(
    stays, paid
):
    rows = [
        payment(booking_id="halves", paid_amount=1500),
        payment(booking_id="refunded"),
        payment(),
    ] * 2
    rows += [payment(booking_id="refunded", payment_status="Refunded")]
    rows += [payment(payment_status="Refunded", paid_amount=500)]
    bookings_df = stays(
        booking(), booking(booking_id="halves"), booking(booking_id="refunded")
    )
    assert to_row_multiset(
        payments.find_duplicate_charges(bookings_df, paid(*rows))
    ) == {("B1", "H1", 3000, 5500, 1, 2500): 1}


def test_duplicate_charges_include_deposits_and_cancelled_bookings(stays, paid):
    rows = [
        payment(booking_id=booking_id, paid_amount=900)
        for booking_id in ("deposit", "cancelled", "mended")
    ] * 2
    rows += [payment(booking_id="mended", payment_status="Refunded", paid_amount=900)]
    statuses = {"deposit": "Confirmed", "cancelled": "Cancelled", "mended": "Confirmed"}
    bookings_df = stays(
        *(
            booking(booking_id=booking_id, booking_status=status)
            for booking_id, status in statuses.items()
        )
    )
    actual = to_row_multiset(
        payments.find_duplicate_charges(bookings_df, paid(*rows)),
        "booking_id",
        "amount_due",
        "refund_due",
    )
    assert actual == Counter([("deposit", 3000, 900), ("cancelled", 0, 900)])


def test_median_price_distributes_skewed_key_across_tasks(spark):
    bookings_df = generate_bookings(spark, 90_001).withColumn(
        prices.PRICE_COLUMN, F.expr("decimal(substr(booking_id, 2)) + 500")
    )
    medians_df = prices.compute_median_prices(bookings_df)
    actual = []
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            max_shuffle_rows_per_task(
                spark, lambda: actual.extend(medians_df.collect())
            )
            < 30_000
        )
    assert [row.usual_price for row in actual] == [45_500]
