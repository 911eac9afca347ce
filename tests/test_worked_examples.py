"""End-to-end query tests on small datasets with hand-calculated results."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from nightaudit.audit import queries as audit
from nightaudit.incremental import queries as incremental
from nightaudit.landing import queries as landing
from nightaudit.quality import queries as quality
from nightaudit.reports import queries as reports
from tests.rows import (
    to_row_multiset,
    booking,
    event,
    hotel,
    landed_file,
    message,
    payment,
    reject,
    room_count,
    write_extract,
)

JULY, AUGUST = date(2025, 7, 1), date(2025, 8, 1)
NOON = datetime(2026, 3, 1, 12)


@pytest.fixture
def run(spark, tmp_path):
    hotels = [hotel(), hotel(hotel_id="H2", hotel_name="Harbour", city="Mumbai")]
    return lambda query, **tables: query(
        spark, write_extract(tmp_path, {"hotels_raw": hotels} | tables)
    )


def make_numbered_bookings(*overrides):
    return [
        booking(**{"booking_id": f"B{number}"} | override)
        for number, override in enumerate(overrides, start=1)
    ]


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def test_monthly_dashboard_uses_hotel_month_inventory_and_rounded_rates(run):
    bookings = make_numbered_bookings(
        {"total_amount": "100000.00", "city": "Chennai"},
        {"total_amount": "100000.01"},
        {"booking_status": "Cancelled"},
        {"hotel_id": "H2", "booking_status": "Cancelled"},
    )
    inventory = [room_count(occupied_rooms=50)] * 2 + [
        room_count(occupied_rooms=0),
        room_count(hotel_id="H2", date=JULY),
    ]
    one_third = Decimal("0.3333")
    adr = Decimal("100000.01")
    assert to_row_multiset(
        run(
            reports.hotel_monthly_dashboard,
            bookings_raw=bookings,
            room_inventory_raw=inventory,
        )
    ) == {
        (
            "H1",
            "Lakeside",
            "Delhi",
            AUGUST,
            3,
            2,
            1,
            one_third,
            Decimal("200000.01"),
            adr,
            one_third,
            33_330,
        ): 1,
        ("H2", "Harbour", "Mumbai", AUGUST, 1, 0, 1, 1, None, None, None, None): 1,
    }


def test_cube_ratios_are_recomputed_from_subtotal_sums(run):
    mumbai = {"city": "Mumbai", "total_amount": 1000}
    bookings = make_numbered_bookings(
        {}, mumbai, mumbai, mumbai | {"booking_status": "Cancelled"}
    )
    cube_df = run(reports.revenue_cube, bookings_raw=bookings)
    assert to_row_multiset(
        cube_df, "city", "total_bookings", "cancellation_rate", "total_revenue", "adr"
    ) == {
        ("Delhi", 1, 0, 3000, 3000): 8,
        ("Mumbai", 3, Decimal("0.3333"), 2000, 1000): 8,
        ("ALL", 4, Decimal("0.25"), 5000, Decimal("1666.67")): 8,
    }


def test_lead_time_band_bounds_are_inclusive(run):
    date_overrides = [
        {"booking_date": date(2025, 8, 10) - timedelta(days)}
        for days in (-1, 0, 7, 8, 30, 31, 90, 91)
    ]
    bookings = make_numbered_bookings(
        *date_overrides,
        {"booking_date": None},
        date_overrides[1] | {"booking_status": "Cancelled"},
    )
    bands_df = run(reports.lead_time_cancellation, bookings_raw=bookings)
    bands_without_cancellations = {
        "negative": 1,
        "8-30": 2,
        "31-90": 2,
        "91+": 1,
        "unknown": 1,
    }
    expected = [
        ("0-7", 3, 3000, Decimal("0.3333")),
        *((band, count, 0, 0) for band, count in bands_without_cancellations.items()),
    ]
    assert to_row_multiset(
        bands_df, "lead_band", "total_bookings", "cancelled_amount", "cancellation_rate"
    ) == Counter(expected)


def test_cash_is_grouped_by_payment_month_and_revenue_by_checkin_month(run):
    payments = [
        payment(payment_date="2025-03-31"),
        payment(
            payment_id="P2",
            payment_date="2025-03-01",
            payment_status="Failed",
            paid_amount=7,
        ),
        payment(
            payment_id="P3",
            payment_date=None,
            payment_status="Refunded",
            paid_amount=500,
        ),
        payment(payment_id="P4", booking_id="unknown"),
    ]
    expected = [
        ("2025-03", 3000, 0, 7, 3000, 0),
        ("2025-08", 0, 0, 0, 0, 3000),
        ("undated", 0, 500, 0, -500, 0),
    ]
    assert to_row_multiset(
        run(reports.monthly_net_cash, bookings_raw=[booking()], payments_raw=payments)
    ) == Counter(expected)


def test_null_fails_key_rules_and_is_unknown_for_other_rules(run):
    bookings = make_numbered_bookings(
        {"nights": 0},
        {"booking_id": None},
        {"hotel_id": None, "total_amount": -1},
        {"city": " "},
        {"checkin_date": None},
        {"nights": 31},
    )
    assert set(
        to_row_multiset(run(quality.booking_rule_scorecard, bookings_raw=bookings))
    ) == {
        ("booking_id", 5, 1, 0, 1),
        ("hotel", 5, 1, 0, 0),
        ("city", 5, 0, 1, 1),
        ("room_type", 6, 0, 0, 0),
        ("checkin_window", 5, 0, 1, 0),
        ("date_order", 5, 0, 1, 0),
        ("nights", 5, 1, 0, 1),
        ("price", 6, 0, 0, 0),
        ("total_amount", 5, 1, 0, 0),
    }


def test_label_mapping_audit_lists_raw_and_normalised_values(run):
    bookings = make_numbered_bookings(
        *(
            {"booking_status": status}
            for status in (" CANCELLED", "Canceled", "Canceled", "", None)
        )
    )
    statuses_df = run(quality.label_mapping_audit, bookings_raw=bookings).filter(
        "column_name = 'booking_status'"
    )
    assert set(to_row_multiset(statuses_df.drop("column_name"))) == {
        (" CANCELLED", "Cancelled", False, 1),
        ("Canceled", "Confirmed", True, 2),
        ("", "Confirmed", True, 1),
        (None, "Confirmed", True, 1),
    }


def test_each_inconsistency_has_its_own_flag(run):
    bookings = make_numbered_bookings(
        {"city": "Mumbai", "booking_date": None},
        {"nights": 2, "total_amount": 2000},
        {"total_amount": "2999.99"},
        {"booking_date": "2025-08-11"},
        {"booking_date": "2025-08-10"},
    )
    assert set(
        to_row_multiset(
            run(quality.booking_consistency_checks, bookings_raw=bookings).drop(
                "hotel_id"
            )
        )
    ) == {
        ("B1", True, False, False, False, 0),
        ("B2", False, True, False, False, 0),
        ("B3", False, False, True, False, Decimal("-0.01")),
        ("B4", False, False, False, True, 0),
    }


def test_exact_inventory_duplicates_are_not_conflicts_and_dedup_keeps_highest_counts(
    run,
):
    conflicting_rows = [
        room_count(date=AUGUST, occupied_rooms=9, available_rooms=rooms)
        for rooms in (10, 20)
    ]
    inventory = [
        room_count(),
        room_count(),
        *conflicting_rows,
        room_count(date=AUGUST, occupied_rooms=2, available_rooms=50),
    ]
    actual = to_row_multiset(
        run(quality.inventory_duplicate_impact, room_inventory_raw=inventory)
    )
    assert actual == {(AUGUST, 5, 2, 1, Decimal(140) / 280, Decimal(69) / 120): 1}


def test_column_profile_distinguishes_blank_padded_and_null_values(run):
    names = [None, "", "  ", " a", "a", "a", "A", "\ta", "\U0001f33f" * 3]
    profile_df = run(
        quality.raw_column_profile,
        hotels_raw=[hotel(hotel_name=name) for name in names],
    )
    column_stats = {row[:2]: row[2:] for row in profile_df.collect()}
    assert len(column_stats) == 30
    assert column_stats["hotels_raw", "hotel_name"] == (9, 1, 7, 2, 1, 3)
    assert column_stats["hotels_raw", "total_rooms"] == (9, 0, 1, None, None, None)
    assert column_stats["payments_raw", "payment_id"] == (0, 0, 0, 0, 0, None)


def test_reject_reasons_are_counted_without_normalisation(run):
    records = [
        reject(rejected_id=rejected_id, reason=reason)
        for rejected_id, reason in enumerate(["BAD", "BAD", "bad", "BAD "])
    ]
    assert set(to_row_multiset(run(audit.rejects_by_reason, past_rejects=records))) == {
        ("BAD", 2),
        ("bad", 1),
        ("BAD ", 1),
    }


def test_recurring_rejects_must_appear_in_multiple_runs(run):
    occurrences = [
        ("a", "{}"),
        ("a", "{}"),
        ("b", "{}"),
        ("a", "{ }"),
        ("a", "{ }"),
        ("a", None),
        ("b", None),
    ]
    records = [
        reject(run_id=run_id, row_data=row_data, rejected_at=minutes_after_noon(i))
        for i, (run_id, row_data) in enumerate(occurrences)
    ]
    records.append(reject(run_id="c", row_data="{}", source_table="bronze.hotels_raw"))
    expected = (
        "bronze.bookings_raw",
        "{}",
        2,
        3,
        minutes_after_noon(0),
        minutes_after_noon(2),
    )
    assert to_row_multiset(run(audit.recurring_rejects, past_rejects=records)) == {
        expected: 1
    }


def test_step_health_ignores_duplicate_events_and_invalid_durations(run):
    events = [
        event(ended_at=NOON + timedelta(microseconds=micros))
        for micros in (10, 20, 30, 40, 40, -1)
    ]
    events += [
        event(started_at=minutes_after_noon(1), ended_at=None),
        event(status="failed", started_at=minutes_after_noon(2)),
    ]
    events += [event(dataset="other", status="failed")]
    assert set(
        to_row_multiset(run(audit.run_step_health, past_run_log=events).drop("step"))
    ) == {
        ("hotels_raw", 7, 1, Decimal("0.1429"), minutes_after_noon(1), 20, 40),
        ("other", 1, 1, 1, None, None, None),
    }


def test_reverting_to_earlier_checksum_counts_as_change(run):
    loads = [("aa", 5), ("aa", 5), (None, 6), ("aa", 5), ("bb", 9), ("aa", 5)]
    events = [
        event(started_at=minutes_after_noon(i), checksum=digest, row_count=row_count)
        for i, (digest, row_count) in enumerate(loads)
    ]
    changes_df = run(
        audit.load_change_detection,
        past_run_log=[*events, events[0], events[4] | {"status": "failed"}],
    )
    expected = [
        (0, None, None, 0),
        (1, 0, True, 0),
        (3, 0, True, 0),
        (4, 4, False, 4),
        (5, -4, False, 5),
    ]
    assert to_row_multiset(
        changes_df,
        "minute(started_at)",
        "row_change",
        "unchanged",
        "minute(same_since)",
    ) == Counter(expected)


def test_snapshot_diff_detects_inserts_updates_and_deletes(run):
    bookings = make_numbered_bookings(
        {"booking_date": None}, {}, {"booking_date": None}, {}
    )
    feed = [
        message(booking_status="Cancelled"),
        message(booking_id="B2", booking_date="2025-08-02", nights=99),
        message(booking_id="B3", booking_date=None),
        message(booking_id="B4", booking_date="2025-07-01", total_amount=1),
        message(booking_id="B5", total_amount=5),
    ]
    assert set(
        to_row_multiset(
            run(
                incremental.bookings_snapshot_diff,
                bookings_raw=bookings,
                booking_feed=feed,
            )
        )
    ) == {
        ("B1", "updated", "booking_date,booking_status", -3000),
        ("B2", "deleted", None, -3000),
        ("B5", "inserted", None, 5),
    }


def test_booking_version_is_valid_until_tracked_column_changes(run):
    states = [
        {"total_amount": None},
        {"total_amount": None, "city": "Mumbai"},
        {},
        {"total_amount": None},
    ]
    bookings = [
        booking(booking_date=date(2025, 8, day), **state)
        for day, state in enumerate(states, start=1)
    ]
    history_df = run(
        incremental.booking_version_history,
        bookings_raw=bookings,
        booking_feed=[message(booking_date=None)],
    )
    actual = to_row_multiset(
        history_df, "version_no", "day(valid_from)", "day(valid_to)", "total_amount"
    )
    assert actual == Counter([(1, 1, 3, None), (2, 3, 4, 3000), (3, 4, None, None)])


def test_file_references_earliest_file_with_same_checksum_and_dataset(run):
    text = "\N{BOM}é\r\n"
    files = [
        landed_file(
            file_id=file_id, content=text, arrived_at=minutes_after_noon(file_id == 1)
        )
        for file_id in (1, 2, 3)
    ]
    files += [
        landed_file(file_id=4, content=text, dataset="payments_raw"),
        landed_file(file_id=5, content=""),
    ]
    digest, empty_digest = (
        hashlib.sha256(content).hexdigest() for content in (text.encode(), b"")
    )
    expected = [
        (1, 7, digest, 2),
        (2, 7, digest, 2),
        (3, 7, digest, 2),
        (4, 7, digest, 4),
        (5, 0, empty_digest, 5),
    ]
    assert to_row_multiset(
        run(landing.file_checksum, csv_files=files).drop("dataset")
    ) == Counter(expected)


def test_run_log_append_truncates_new_messages_and_preserves_existing_events(run):
    malformed_csv = '"' + "\U0001f33f" * 1500
    files = [
        landed_file(arrived_at="2026-03-14 09:15:00.999999"),
        landed_file(file_id=2, content=malformed_csv),
    ]
    run_log_df = run(
        landing.run_log_append,
        csv_files=files,
        past_run_log=[event(run_id="old", message="x" * 1200)] * 2,
    )
    assert to_row_multiset(run_log_df, "run_id", "status", "row_count", "message") == {
        ("old", "success", None, "x" * 1200): 2,
        (
            "20260314T091500Z",
            "success",
            1,
            "Loaded 1 rows into bronze.hotels_raw from inbox/hotels_raw.csv",
        ): 1,
        ("20260301T120000Z", "failed", None, f"bad_record: {malformed_csv}"[:1000]): 1,
    }


def test_header_drift_compares_column_names_and_order_but_ignores_quoting(run):
    contents = [
        "hotel_id,city\nH1,a",
        '\N{BOM}"hotel_id",city\r\n',
        "city,hotel_id,stars",
    ]
    files = [
        landed_file(file_id=i, content=text, arrived_at=minutes_after_noon(i))
        for i, text in enumerate(contents)
    ]
    assert set(
        to_row_multiset(
            run(landing.landed_header_drift, csv_files=files).drop("dataset")
        )
    ) == {
        (
            "hotel_id,city",
            "hotel_name,total_rooms",
            "",
            2,
            minutes_after_noon(0),
            minutes_after_noon(1),
        ),
        (
            "city,hotel_id,stars",
            "hotel_name,total_rooms",
            "stars",
            1,
            minutes_after_noon(2),
            minutes_after_noon(2),
        ),
    }
