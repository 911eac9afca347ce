from __future__ import annotations

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from nightaudit import Rules
from nightaudit.audit import quarantine, queries
from nightaudit.refresh.queries import reject_table_append
from nightaudit.schemas import HOTELS, REJECTED_ROWS
from tests.oracle import run_sql
from tests.rows import to_row_multiset, booking, make_df, hotel, reject

NOON = datetime(2026, 9, 1, 12)


def test_runs_started_in_same_second_get_unique_ids(warehouse):
    assert [warehouse.run_log.start_run(NOON).id for _ in range(2)] == [
        "20260901T120000Z",
        "20260901T120001Z",
    ]


@pytest.mark.parametrize("old_ids", [[], [-5, 1, 2**24 + 2], [2**63 - 1]])
def test_reject_ids_stay_unique_across_runs_with_identical_rows(
    spark, warehouse, old_ids
):
    warehouse.rejects.adopt(
        make_df(
            spark, REJECTED_ROWS, [reject(rejected_id=old_id) for old_id in old_ids]
        )
    )
    for count in (50, 0, 50):
        run = warehouse.run_log.start_run(NOON)
        warehouse.rejects.append(
            make_df(spark, REJECTED_ROWS, [reject()] * count).repartition(3), run
        )
        assert warehouse.rejects.of_run(run).count() == count
    ids = [row.rejected_id for row in warehouse.reject_history().collect()]
    assert len(set(ids) - {None}) == len(ids) == 100 + len(old_ids)
    assert set(old_ids) <= set(ids)


@pytest.mark.parametrize("query", [queries.run_history, queries.bronze_load_history])
def test_history_is_sorted_by_start_time_desc_nulls_last(spark, extracts, query):
    start_times = [
        row.started_at or datetime.min
        for row in query(spark, extracts["awkward"]).collect()
    ]
    assert start_times == sorted(start_times, reverse=True)


def test_reject_spikes_use_per_table_median_as_baseline(spark):
    rejects_per_run = {"a": 1, "b": 2, "c": 2, "d": 6, "e": 7}
    records = [
        reject(run_id=run_id)
        for run_id, count in rejects_per_run.items()
        for _ in range(count)
    ]
    records += [reject(source_table="bronze.hotels_raw")] * 50
    spikes_df = quarantine.detect_reject_spikes(make_df(spark, REJECTED_ROWS, records))
    assert to_row_multiset(spikes_df, "run_id", "rejected_rows", "usual_rows") == {
        ("e", 7, 2): 1
    }


def test_revalidation_parses_stored_json_strictly(spark):
    def make_json(**changes):
        return json.dumps(booking(**changes))

    # The malformed JSON payloads are synthetic.
    unreadable = [
        None,
        "",
        "null",
        "3",
        '"text"',
        "[]",
        f"[{make_json()}]",
        make_json()[:-1],
        make_json() + " x",
        make_json() * 2,
    ]
    unreadable += [
        f"{make_json()}, {make_json()}",
        f"{make_json()}] x",
        "{'booking_id': 'B1'}",
    ]
    unreadable += [
        make_json(nights=value) for value in (1.5, 2**31, "3", True, [3], float("nan"))
    ]
    unreadable += [
        make_json(total_amount=0.001),
        make_json(checkin_date="2025-02-30"),
        make_json(booking_date=20250801),
    ]
    unreadable += [
        make_json().replace("3000", number)
        for number in ("1e-30", "1e16", "1e99999999999", "03", "3.", "+3")
    ]
    unreadable += [
        make_json(nights=777).replace("777", "3.00000000000000000001"),
        make_json() + "]} x",
        make_json() + "} x",
    ]
    expected = dict.fromkeys(unreadable, ("unreadable", None, None)) | {
        f" {make_json(booking_id=' B1 ', extra={'a': 1}, nights=3.0)}\n": (
            "accepted",
            "B1",
            3000,
        ),
        make_json(booking_id=12345678901234567890, booking_date=None): (
            "accepted",
            "12345678901234567890",
            3000,
        ),
        make_json().replace("3000", "1234567890123456.78"): (
            "accepted",
            "B1",
            Decimal("1234567890123456.78"),
        ),
        make_json().replace("3000", "2.5e7"): ("accepted", "B1", 25_000_000),
        make_json().replace("3000", "12500000000000000000000e-22"): (
            "accepted",
            "B1",
            Decimal("1.25"),
        ),
        make_json().replace("3000", "-0.0e-99"): ("accepted", "B1", 0),
        make_json().replace('"B1"', '1.50, "x": 1, "x": [2]'): (
            "accepted",
            "1.50",
            3000,
        ),
        make_json().replace('"B1"', "1e3"): ("accepted", "1e3", 3000),
        make_json(booking_id='a": 1 \\'): ("accepted", 'a": 1 \\', 3000),
        make_json(hotel_id="H2"): ("still_invalid", "B1", 3000),
        make_json(booking_id=" "): ("still_invalid", "", 3000),
        "{}": ("still_invalid", None, None),
    }
    rejects_df = make_df(
        spark,
        REJECTED_ROWS,
        [reject(rejected_id=i, row_data=payload) for i, payload in enumerate(expected)],
    )
    revalidated_df = quarantine.revalidate_bookings(
        rejects_df.repartition(2), make_df(spark, HOTELS, [hotel()]), Rules()
    )
    actual = to_row_multiset(
        revalidated_df, "rejected_id", "outcome", "booking_id", "total_amount"
    )
    assert actual == Counter(
        (i, *outcome) for i, outcome in enumerate(expected.values())
    )
