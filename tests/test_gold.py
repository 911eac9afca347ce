from __future__ import annotations
from datetime import date
from decimal import Decimal

from nightaudit.plans import gold
from nightaudit.schemas import BOOKINGS, MONTHLY_REVENUE, ROOM_INVENTORY
from tests.rows import booking, make_df, room_count

JULY, AUGUST, SEPTEMBER = (date(2025, month, 1) for month in (7, 8, 9))


def dashboard(spark, bookings, inventory):
    revenue_df = gold.monthly_revenue(make_df(spark, BOOKINGS, bookings))
    rows = gold.dashboard(
        revenue_df, gold.monthly_occupancy(make_df(spark, ROOM_INVENTORY, inventory))
    ).collect()
    return {row.month: row for row in rows}


def test_adr_is_per_booking_and_revpar_uses_rounded_inputs(spark):
    bookings = [
        booking(total_amount="10000.00", nights=9),
        booking(total_amount="20000.01"),
    ]
    inventory = [
        room_count(available_rooms=1, occupied_rooms=1),
        room_count(available_rooms=2, occupied_rooms=0),
    ]
    row = dashboard(spark, [*bookings, booking(booking_status="Cancelled")], inventory)[
        AUGUST
    ]
    assert (row.adr, row.occupancy_rate, row.revpar) == (
        Decimal("15000.01"),
        Decimal("0.3333"),
        Decimal("4999.50"),
    )
    assert (row.total_bookings, row.cancellation_rate) == (3, Decimal("0.3333"))


def test_dashboard_handles_months_with_missing_bookings_or_inventory(spark):
    bookings = [
        booking(checkin_date="2025-07-31", booking_status="Cancelled"),
        booking(),
    ]
    rows_by_month = dashboard(
        spark, bookings, [room_count(date="2025-07-01"), room_count(date="2025-09-01")]
    )
    actual = {
        month: (row.total_revenue, row.adr, row.occupancy_rate, row.revpar)
        for month, row in rows_by_month.items()
    }
    assert actual == {
        JULY: (None, None, Decimal("0.6"), None),
        AUGUST: (3000, 3000, None, None),
    }


def test_trend_series_preserves_nulls_and_is_sorted_by_month(spark):
    bookings_df = make_df(
        spark,
        BOOKINGS,
        [booking(), booking(checkin_date="2025-07-31", booking_status="Cancelled")],
    )
    series = gold.build_trend_series(gold.monthly_revenue(bookings_df)).collect()
    assert [(row.month, row.value) for row in series if row.metric == "adr"] == [
        (JULY, None),
        (AUGUST, 3000),
    ]
