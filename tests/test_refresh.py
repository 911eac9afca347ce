"""End-to-end tests of the refresh from CSV files to the dashboard, using the CLI commands a user would run."""

from __future__ import annotations

import csv
import json
import re
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from nightaudit import Rules, Warehouse, open_data, refresh
from nightaudit.cli import export, report, update
from nightaudit.cli.refresh import main
from nightaudit.plans.entities import BOOKINGS, ENTITIES, HOTELS, PAYMENTS
from nightaudit.refresh.status import (
    compare_tables,
    build_load_manifest,
    summarize_step_status,
)
from nightaudit.reports.queries import hotel_monthly_dashboard
from nightaudit.sources.csv_text import CsvInputError
from nightaudit.sources.tables import TableNotBuiltError
from nightaudit.sources.versions import Draft
from nightaudit.warehouse import catalog
from tests.csv_by_hand import reference_checksum
from tests.rows import (
    to_row_multiset,
    booking,
    make_df,
    hotel,
    payment,
    room_count,
    room_type,
)

SOURCE_ROWS = {
    "hotels_raw": [
        hotel(),
        hotel(total_rooms=50),
        hotel(hotel_id="H2", hotel_name="N/A", city="Pune"),
    ],
    "room_types_raw": [room_type()],
    "bookings_raw": [
        booking(),
        booking(booking_id="B2", hotel_id="H2"),
        booking(booking_id="B3", booking_status="cancelled"),
    ],
    "payments_raw": [payment(), payment(payment_id="P2", booking_id="B2")],
    "room_inventory_raw": [room_count()],
}
EXPECTED_AUGUST_ROW = (
    date(2025, 8, 1),
    2,
    1,
    1,
    Decimal("0.5"),
    3000,
    3000,
    Decimal("0.6"),
    1800,
)


def write_inputs(folder: Path, **overrides: list[dict] | None) -> str:
    folder.mkdir()
    for dataset, rows in (SOURCE_ROWS | overrides).items():
        if rows:
            with (folder / f"{dataset}.csv").open("w", newline="") as file:
                writer = csv.DictWriter(file, list(rows[0]))
                writer.writeheader()
                writer.writerows(rows)
    return str(folder)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("source") / "inputs")


@pytest.fixture(scope="module")
def refreshed(spark, inputs, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("refreshed"))
    main([" ALL ", "--warehouse", root, "--inputs", inputs])
    return Warehouse(spark, root)


def test_full_refresh_builds_reconciled_dashboard(refreshed):
    assert to_row_multiset(refreshed.dashboard.read()) == {EXPECTED_AUGUST_ROW: 1}
    assert to_row_multiset(refreshed.reconciliation.read(), "diff") == {(0,): 2}


def test_rejecting_hotel_quarantines_its_bookings_and_their_payments(refreshed):
    rejects_by_table = {
        row.source_table: json.loads(row.row_data)
        for row in refreshed.reject_history().collect()
    }
    assert set(rejects_by_table) == {
        "bronze.hotels_raw",
        "bronze.bookings_raw",
        "bronze.payments_raw",
    }
    assert rejects_by_table["bronze.hotels_raw"] == hotel(
        hotel_id="H2", hotel_name=None, city="Pune"
    )


def test_every_dataset_and_step_is_logged_under_one_run_id(refreshed, inputs):
    events = {row.dataset: row for row in refreshed.run_events().collect()}
    assert set(events) == {
        *SOURCE_ROWS,
        "all_bronze_tables",
        "silver_layer",
        "gold_layer",
    }
    (run_id,) = {event.run_id for event in events.values()}
    assert re.fullmatch(r"\d{8}T\d{6}Z", run_id)
    assert all(
        event.status == "success" and event.started_at < event.ended_at
        for event in events.values()
    )
    for dataset, rows in SOURCE_ROWS.items():
        checksum = reference_checksum(Path(inputs, f"{dataset}.csv").read_bytes())
        assert (events[dataset].row_count, events[dataset].checksum) == (
            len(rows),
            checksum,
        )
    expected_message = "hotels=1; room_types=1; bookings=2; payments=1; room_inventory=1; rejected_rows_this_run=3"
    assert events["silver_layer"].message == expected_message


def test_reports_read_the_stored_tables(spark, refreshed, tmp_path):
    assert all(
        "/silver/bookings/" in file
        for file in open_data(spark, refreshed.root).bookings.inputFiles()
    )
    report.main(
        [
            "booking_payment_balance",
            "--data",
            refreshed.root,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    actual = to_row_multiset(
        spark.read.parquet(str(tmp_path / "out")), "booking_id", "settlement"
    )
    assert actual == Counter([("B1", "settled"), ("B3", "settled")])


def test_report_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        report.main(["--help"])
    assert re.search(r"reject_spikes +Runs that quarantined", capsys.readouterr().out)


def test_exports(refreshed, tmp_path, capsys):
    export.main(
        ["--warehouse", refreshed.root, "dashboard", str(tmp_path / "months.csv")]
    )
    last_line = (tmp_path / "months.csv").read_text().splitlines()[-1]
    assert last_line == "2025-08-01,2,1,1,0.5000,3000.00,3000.00,0.6000,1800.00"
    export.main(
        [
            "--warehouse",
            refreshed.root,
            "sql",
            "SELECT revpar + 1 FROM gold_dashboard_monthly",
        ]
    )
    export.main(
        [
            "--warehouse",
            refreshed.root,
            "database",
            "silver.bookings",
            "audit.etl_run_log",
        ]
    )
    stdout = capsys.readouterr().out
    assert "1801.00" in stdout and "silver.bookings: 2 rows" in stdout
    large_result_query = "SELECT id, repeat(hotel_name, 20) AS name FROM silver_hotels, range(500) ORDER BY id"
    export.main(
        [
            "--warehouse",
            refreshed.root,
            "sql",
            large_result_query,
            "--out",
            str(tmp_path / "all"),
        ]
    )
    readers = [
        csv.DictReader(file.read_text().splitlines())
        for file in sorted((tmp_path / "all").glob("*.csv"))
    ]
    expected = [{"id": str(row_id), "name": "Lakeside" * 20} for row_id in range(500)]
    assert [record for reader in readers for record in reader] == expected


@pytest.mark.parametrize("arguments", [["rebuild"], ["all"]])
def test_unknown_or_incomplete_commands_are_rejected(arguments, tmp_path):
    with pytest.raises(SystemExit):
        main([*arguments, "--warehouse", str(tmp_path)])


# The invalid date is synthetic test data.
@pytest.mark.parametrize(
    ("bookings", "complaint"),
    [(None, "Missing"), ([booking(booking_date="2025-02-30")], "02-30")],
)
def test_load_stops_at_first_invalid_input(
    warehouse, inputs, tmp_path, bookings, complaint
):
    manifest_df = build_load_manifest(warehouse, refresh.load_bronze(warehouse, inputs))
    assert tuple(manifest_df.filter("load_order = 1").first())[:6] == (
        "hotels_raw",
        1,
        "success",
        3,
        1,
        36,
    )

    invalid_inputs = write_inputs(
        tmp_path / "faulty",
        hotels_raw=[hotel()],
        bookings_raw=bookings,
        payments_raw=[payment()],
    )
    run = warehouse.run_log.start_run()
    with pytest.raises(Exception, match=complaint):
        refresh.load_bronze(warehouse, invalid_inputs, run)

    assert [
        warehouse.raw(entity).count() for entity in (HOTELS, BOOKINGS, PAYMENTS)
    ] == [1, 3, 2]
    assert len(list(Path(warehouse.bronze(PAYMENTS).path).glob("v*"))) == 1
    events = {
        row.dataset: row
        for row in warehouse.run_events().collect()
        if row.run_id == run.id
    }
    assert {dataset: event.status for dataset, event in events.items()} == {
        "hotels_raw": "success",
        "room_types_raw": "success",
        "bookings_raw": "failed",
        "all_bronze_tables": "failed",
    }
    assert complaint in events["bookings_raw"].message


def test_reloading_one_table_logs_just_that_table(warehouse, inputs):
    for _ in range(2):
        refresh.reload_table(warehouse, HOTELS, f"{inputs}/hotels_raw.csv")
    with pytest.raises(CsvInputError):
        refresh.reload_table(warehouse, HOTELS, f"{inputs}/payments_raw.csv")
    assert warehouse.raw(HOTELS).count() == 3
    events = to_row_multiset(
        warehouse.run_events(), "dataset", "status", "length(checksum)"
    )
    assert events == {("hotels_raw", "success", 64): 2, ("hotels_raw", "failed", 64): 1}


def test_refresh_resumes_from_stored_bronze_after_silver_failure(
    warehouse, inputs, monkeypatch
):
    def fail_on_bookings(entity, raw_df):
        if entity is BOOKINGS:
            raise RuntimeError("x" * 5000)
        Warehouse.store_clean(warehouse, entity, raw_df)

    monkeypatch.setattr(warehouse, "store_clean", fail_on_bookings)
    with pytest.raises(RuntimeError):
        refresh.run_command("all", warehouse, inputs)
    failures_df = warehouse.run_events().filter("status = 'failed'")
    assert to_row_multiset(failures_df, "step", "message") == {
        ("build_silver", "x" * 1000): 1
    }
    assert not warehouse.tables(catalog.GOLD)

    monkeypatch.undo()
    run = refresh.run_command("build_silver", warehouse)
    refresh.run_command("build_gold", warehouse)
    assert to_row_multiset(warehouse.dashboard.read()) == {EXPECTED_AUGUST_ROW: 1}
    expected = [
        ("load_bronze", 1, 0, 10, None),
        ("build_silver", 1, 1, 6, 3),
        ("build_gold", 1, 0, 3, None),
    ]
    assert to_row_multiset(summarize_step_status(warehouse, run)) == Counter(expected)


def test_gold_without_silver_fails_and_is_logged(warehouse):
    with pytest.raises(TableNotBuiltError):
        refresh.build_gold(warehouse)
    assert to_row_multiset(warehouse.run_events(), "dataset", "status") == {
        ("gold_layer", "failed"): 1
    }


def test_rules_are_persisted_and_late_arriving_bookings_restate_a_month(
    spark, warehouse, inputs, tmp_path
):
    (tmp_path / "rules.json").write_text('{"cities": ["delhi", "pune"]}')
    main(
        [
            "all",
            "--warehouse",
            warehouse.root,
            "--inputs",
            inputs,
            "--rules",
            str(tmp_path / "rules.json"),
        ]
    )
    assert open_data(spark, warehouse.root).rules == Rules(cities=("Delhi", "Pune"))
    assert [warehouse.clean(entity).count() for entity in ENTITIES] == [2, 1, 3, 2, 1]

    late_bookings = [
        booking(booking_id="B4", city="Pune"),
        booking(booking_id="B5", checkin_date="2025-07-30"),
    ]
    folder = write_inputs(tmp_path / "late", bookings_raw=late_bookings)
    merge_command = ["merge", f"{folder}/bookings_raw.csv"]
    for command in (merge_command, ["recheck"], ["restate", "2025-08"], ["reconcile"]):
        update.main(["--warehouse", warehouse.root, *command])
    assert to_row_multiset(warehouse.dashboard.read(), "month", "total_revenue") == {
        (date(2025, 8, 1), 9000): 1
    }
    warehouse.create_views()
    assert to_row_multiset(
        spark.sql("SELECT sum(total_revenue) FROM gold_live_hotel_revenue")
    ) == {(12_000,): 1}
    assert [Path(folder).parent.name for folder in warehouse.superseded()] == [
        "dashboard_monthly",
        "reconciliation",
    ]
    assert to_row_multiset(
        warehouse.monthly_reconciliation.read().filter("diff <> 0"), "month"
    ) == {(date(2025, 7, 1),): 2}
    assert to_row_multiset(warehouse.reconciliation.read(), "diff") == {
        (3000,): 1,
        (1,): 1,
    }

    for command in ("build_gold", "build_silver", "build_gold"):
        refresh.run_command(command, Warehouse(spark, warehouse.root))
        hotel_dashboard_df = hotel_monthly_dashboard(spark, warehouse.root)
        assert to_row_multiset(
            hotel_dashboard_df, "sum(total_revenue)"
        ) == to_row_multiset(warehouse.dashboard.read(), "sum(total_revenue)")
        assert to_row_multiset(hotel_dashboard_df, "sum(total_revenue)") == {
            (12_000,): 1
        }
    refresh.load_bronze(warehouse, inputs)
    assert warehouse.raw(BOOKINGS).count() == 3


def test_run_event_is_persisted_before_next_table_is_replaced(
    warehouse, inputs, monkeypatch
):
    original_publish, event_counts = Draft.publish, []
    monkeypatch.setattr(
        Draft,
        "publish",
        lambda draft: event_counts.append(warehouse.run_events().count())
        or original_publish(draft),
    )
    refresh.load_bronze(warehouse, inputs)
    assert event_counts == [0, 1, 2, 3, 4]


def test_stored_bytes_excludes_superseded_versions(spark, warehouse):
    sizes = set()
    for _ in range(3):
        warehouse.bronze(HOTELS).replace(make_df(spark, HOTELS.schema, [hotel()]))
        sizes.add(warehouse.stored_bytes())
    assert len(sizes) == 1 and min(sizes) > 0


def test_compare_tables_counts_missing_duplicates_and_changed_rows(spark):
    left_df = make_df(spark, HOTELS.schema, [{}, {}, {}, hotel(), hotel(hotel_id="H2")])
    right_df = make_df(
        spark, HOTELS.schema, [{}, hotel(), hotel(), hotel(hotel_id="H2", city=None)]
    )
    assert to_row_multiset(
        compare_tables({"hotels": left_df}, {"hotels": right_df})
    ) == {("hotels", 5, 4, 3): 1}
