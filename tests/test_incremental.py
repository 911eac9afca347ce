from __future__ import annotations

from collections import Counter
from datetime import date

import duckdb
import pytest

from nightaudit import refresh
from nightaudit.incremental import batches, queries
from nightaudit.incremental.ledger import IncrementalBookingTable
from nightaudit.incremental.revenue import RevenueRollup, restate_months
from nightaudit.plans import gold
from nightaudit.plans.entities import ENTITIES, HOTELS
from nightaudit.schemas import BOOKINGS
from nightaudit.warehouse import Extract, Warehouse, catalog
from tests.oracle import assert_tables_equal, run_sql
from tests.rows import (
    to_row_multiset,
    booking,
    make_df,
    hotel,
    generate_bookings,
    payment,
    room_count,
    room_type,
    write_extract,
)
from tests.workload import count_rows_read

JULY, AUGUST, SEPTEMBER = (date(2025, month, 1) for month in (7, 8, 9))


@pytest.fixture
def ledger(warehouse_with_hotels):
    return IncrementalBookingTable(warehouse_with_hotels)


@pytest.fixture
def rows(spark):
    return lambda *bookings: make_df(spark, BOOKINGS, bookings)


def test_invalid_latest_record_deletes_booking_until_newer_valid_record(ledger, rows):
    ledger.load(rows(booking()))
    ledger.merge(rows(booking(booking_date="2025-08-05", total_amount=-1)))
    ledger.merge(rows(booking(booking_date="2025-08-04")))
    assert to_row_multiset(ledger.bookings()) == {}
    ledger.merge(rows(booking(booking_date="2025-08-06", total_amount=7)))
    assert to_row_multiset(ledger.bookings(), "total_amount") == {(7,): 1}


def test_merge_is_idempotent(ledger, rows):
    batch_df = rows(booking(), booking(booking_id="B2", booking_date=None, city=None))
    ledger.merge(batch_df)
    previous_version = ledger.table.version_number()
    ledger.merge(batch_df)
    assert ledger.table.changes_since(previous_version).count() == 0


def test_rollup_rewrites_only_affected_groups_and_drops_empty_groups(ledger, rows):
    rollup = RevenueRollup(ledger, catalog.LIVE_HOTEL_REVENUE)
    ledger.load(rows(booking(), booking(booking_id="B2", hotel_id="H2")))
    rollup.catch_up()
    ledger.merge(
        rows(
            booking(
                booking_date="2025-08-02",
                checkin_date="2025-07-30",
                booking_status="Cancelled",
            )
        )
    )
    rollup.catch_up()
    rollup.catch_up()
    assert to_row_multiset(rollup.read()) == Counter(
        [("H1", JULY, 0, 1, 1, None, None), ("H2", AUGUST, 1, 0, 1, 3000, 3000)]
    )
    assert to_row_multiset(rollup.table.changes_since(1), "hotel_id") == {("H1",): 2}


def test_rollup_catches_up_after_missed_merges_compaction_and_reload(ledger, rows):
    rollup = RevenueRollup(ledger)
    ledger.merge(rows(booking()))
    rollup.catch_up()
    ledger.merge(
        rows(
            booking(booking_date="2025-08-02", total_amount=10),
            booking(booking_id="B2"),
        )
    )
    ledger.table.compact()
    ledger.merge(rows(booking(booking_date="2025-08-03", total_amount=20)))
    rollup.catch_up()
    assert to_row_multiset(rollup.read()) == {(AUGUST, 2, 0, 2, 3020, 1510): 1}
    ledger.load(rows(booking(total_amount=5)))
    rollup.catch_up()
    assert to_row_multiset(rollup.read()) == {(AUGUST, 1, 0, 1, 5, 5): 1}


def test_revalidates_bookings_for_late_arriving_and_deleted_hotels(spark, ledger, rows):
    rollup = RevenueRollup(ledger, catalog.LIVE_HOTEL_REVENUE)
    ledger.load(
        rows(*(booking(booking_id=f"B{i}", hotel_id=f"H{i}") for i in (1, 2, 3, 4)))
    )
    rollup.catch_up()
    ledger.warehouse.silver(HOTELS).replace(
        make_df(spark, HOTELS.schema, [hotel(), hotel(hotel_id="H3")])
    )
    ledger.recheck()
    rollup.catch_up()
    assert to_row_multiset(ledger.table.changes_since(1), "booking_id") == Counter(
        [("B2",), ("B3",)]
    )
    assert to_row_multiset(rollup.read(), "hotel_id", "total_revenue") == Counter(
        [("H1", 3000), ("H3", 3000)]
    )


def test_restatement_preserves_closed_months_and_is_idempotent(warehouse, rows):
    warehouse.monthly_revenue.replace(
        gold.monthly_revenue(rows(booking(checkin_date=JULY), booking()))
    )
    current_df = rows(
        booking(checkin_date=JULY, total_amount=1),
        booking(checkin_date=SEPTEMBER, total_amount=2),
    )
    for _ in range(2):
        restate_months(warehouse, current_df, [date(2025, 8, 15), SEPTEMBER])
        actual = to_row_multiset(
            warehouse.monthly_revenue.read(), "month", "total_revenue"
        )
        assert actual == Counter([(JULY, 3000), (SEPTEMBER, 2)])


def test_small_merge_avoids_full_table_scan(spark, ledger, rows):
    def merge_and_count_reads(booking_date):
        updates = [
            booking(
                booking_id=f"B{i * 99_991}", booking_date=booking_date, total_amount=1
            )
            for i in range(10)
        ]
        return count_rows_read(spark, lambda: ledger.merge(rows(*updates)))

    ledger.load(generate_bookings(spark, 1_000_000))
    assert merge_and_count_reads("2025-08-02") < 100_000
    ledger.table.compact(buckets=64)
    assert merge_and_count_reads("2025-08-03") < 15_000
    assert to_row_multiset(
        ledger.bookings(), "count(*)", "count_if(booking_date = '2025-08-03')"
    ) == {(1_000_000, 10): 1}


def test_incremental_refresh_matches_full_rebuild_after_retry(
    spark, rows, tmp_path, monkeypatch
):
    july_overrides = {
        "hotel_id": "H2",
        "checkin_date": "2025-07-30",
        "date": "2025-07-30",
    }
    tables = {
        "hotels_raw": [hotel()],
        "room_types_raw": [room_type(), room_type(room_type_id="R2", hotel_id="H2")],
        "bookings_raw": [booking(), booking(booking_id="B2", **july_overrides)],
        "payments_raw": [
            payment(payment_id=f"P{i}", booking_id=f"B{i}") for i in (1, 2, 3)
        ],
        "room_inventory_raw": [
            room_count(),
            room_count(**july_overrides),
            room_count(**july_overrides),
            room_count(occupied_rooms=-1),
        ],
    }
    warehouse = Warehouse.temporary(
        spark, Extract(spark, write_extract(tmp_path, tables))
    )

    def snapshot_tables():
        stored_tables = warehouse.tables(
            [*catalog.SILVER.values(), *catalog.GOLD, catalog.RECONCILIATION]
        )
        return {name: to_row_multiset(df) for name, df in stored_tables.items()}

    refresh.build_silver(warehouse)
    refresh.build_gold(warehouse)
    hotels_df = make_df(
        spark, HOTELS.schema, [hotel(total_rooms=900), hotel(hotel_id="H2")]
    )
    batch = hotels_df, rows(booking(booking_id="B3", hotel_id="H2"))
    monkeypatch.setattr(RevenueRollup, "catch_up", lambda rollup: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        batches.apply_batch(warehouse, *batch)
    monkeypatch.undo()
    batches.apply_batch(warehouse, *batch)
    incremental_snapshot = snapshot_tables()
    assert [
        incremental_snapshot[f"silver.{entity.name}"].total() for entity in ENTITIES
    ] == [1, 1, 2, 2, 2]
    status_counts = to_row_multiset(
        warehouse.run_events().filter("step = 'incremental_refresh'"), "status"
    )
    assert status_counts == {("failed",): 1, ("success",): 1}
    refresh.build_silver(warehouse)
    refresh.build_gold(warehouse)
    assert snapshot_tables() == incremental_snapshot
