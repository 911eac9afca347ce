"""Streaming job tests that check the target table after each micro-batch, a restart, or a crash just before a commit."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nightaudit import schemas
from nightaudit.cli import stream
from nightaudit.plans.entities import BOOKINGS
from nightaudit.session import session_settings
from nightaudit.streaming import intake, monitors
from tests.rows import make_arrow_table, to_row_multiset, event, message, room_count


class ParquetStreamSource:
    def __init__(self, spark, folder: Path, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def send(self, *rows):
        pq.write_table(
            make_arrow_table(self.schema, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def source(spark, tmp_path):
    return lambda schema: ParquetStreamSource(
        spark, tmp_path / f"source of {schema.names[0]}", schema
    )


def drain_and_replay_last_batch(job):
    """Run the job, delete the last commit from its checkpoint, and rerun it to replay that micro-batch."""
    job.drain()
    commits_dir = Path(job.checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)
    job.drain()


def test_files_are_ingested_exactly_once_and_malformed_file_fails_stream(
    warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_csv(filename, record):
        (inbox / filename).write_text(",".join(BOOKINGS.schema.names) + f"\n{record}\n")

    write_csv("1.csv", '007,"a\nb"')
    stream.main(["ingest", str(inbox), "--warehouse", warehouse.root])
    write_csv("2.csv", "007,NA")
    job = intake.ingest_files(warehouse, BOOKINGS, str(inbox))
    drain_and_replay_last_batch(job)
    # The invalid date is synthetic test data.
    write_csv("3.csv", "008,,,,someday")
    with pytest.raises(Exception, match="someday"):
        job.drain()
    assert to_row_multiset(job.read(), "booking_id", "hotel_id") == Counter(
        [("007", "a\nb"), ("007", None)]
    )


def test_feed_drops_only_exact_duplicates_regardless_of_lateness(warehouse, source):
    feed = source(schemas.BOOKING_FEED)
    job = intake.deduplicate_feed(warehouse, feed.stream)
    feed.send(message(), message(sent_at=None, city=None))
    job.drain()
    duplicates = [
        message(received_at="2030-01-01 00:00:00"),
        message(sent_at=None, city=None),
    ]
    distinct_messages = [
        message(message_id=2),
        message(sent_at=None, city=""),
        message(sent_at="2025-08-01 09:00:00.000001"),
    ]
    feed.send(*duplicates, *distinct_messages)
    drain_and_replay_last_batch(job)
    assert list(to_row_multiset(job.read()).values()) == [1] * 5
    assert (
        warehouse.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def test_each_invalid_delivery_is_quarantined_with_booking_as_json(
    warehouse_with_hotels, source
):
    feed = source(schemas.BOOKING_FEED)
    job = intake.quarantine_feed(warehouse_with_hotels, feed.stream)
    feed.send(message(), message(hotel_id=None), message(hotel_id=None))
    drain_and_replay_last_batch(job)
    actual = to_row_multiset(
        job.read(),
        "contains(row_data, '\"hotel_id\":null')",
        "size(json_object_keys(row_data))",
    )
    assert actual == {(True, 13): 2}


def test_replayed_inventory_batch_is_not_double_counted(warehouse_with_hotels, source):
    inventory = source(schemas.ROOM_INVENTORY)
    inventory.send(room_count(date="2025-07-01"), room_count(hotel_id="H9"))
    stream.main(
        ["occupancy", str(inventory.folder), "--warehouse", warehouse_with_hotels.root]
    )
    inventory.send(room_count(date="2025-07-06", occupied_rooms=40))
    job = monitors.city_occupancy(warehouse_with_hotels, inventory.stream)
    drain_and_replay_last_batch(job)
    assert to_row_multiset(job.read()) == {
        ("Delhi", date(2025, 6, 30), 100, 200, 0.5): 1
    }


def test_late_message_counts_in_its_event_time_hour(warehouse, source):
    feed = source(schemas.BOOKING_FEED)
    job = monitors.feed_lateness(warehouse, feed.stream)
    feed.send(message(received_at="2025-08-01 10:00:00"), message(sent_at=None))
    with session_settings(warehouse.spark, {"spark.sql.shuffle.partitions": "5000"}):
        job.drain()
    assert len(list(Path(job.checkpoint, "state", "0").glob("[0-9]*"))) == 8
    feed.send(message(received_at="2025-08-01 10:00:00.000001"))
    drain_and_replay_last_batch(job)
    assert to_row_multiset(job.read()) == {
        (datetime(2025, 8, 1, 9), 2, 1, 3_600_000_001): 1
    }


def test_late_failure_event_merges_two_incidents(warehouse, source):
    def make_failure(minute):
        return event(status="failed", started_at=datetime(2026, 3, 1, 12, minute))

    events = source(schemas.RUN_LOG)
    job = monitors.failure_incidents(warehouse, events.stream)
    events.send(
        make_failure(5),
        make_failure(25),
        make_failure(25),
        event(),
        event(status="failed", started_at=None),
    )
    job.drain()
    assert to_row_multiset(job.read(), "failures") == {(1,): 1, (2,): 1}
    events.send(make_failure(15))
    drain_and_replay_last_batch(job)
    assert to_row_multiset(
        job.read(), "minute(first_failed_at)", "minute(last_failed_at)", "failures"
    ) == {(5, 25, 4): 1}
    events.send(
        make_failure(40), event(status="failed", started_at="2026-03-01 11:00:00")
    )
    job.drain()
    assert to_row_multiset(
        warehouse.table(job.target).changes_since(2), "failures"
    ) == {(1,): 2}
    events.send(make_failure(5), make_failure(4), make_failure(10), make_failure(40))
    job.drain()
    assert to_row_multiset(
        job.read(), "minute(first_failed_at)", "failures"
    ) == Counter([(0, 1), (4, 7), (40, 2)])
