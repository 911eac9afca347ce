"""Batches that are too large to broadcast must still avoid shuffling most stored rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nightaudit.incremental.batches import update_silver
from nightaudit.incremental.ledger import IncrementalBookingTable
from nightaudit.incremental.revenue import RevenueRollup
from nightaudit.operators import sieve
from nightaudit.plans import silver
from nightaudit.plans.entities import BOOKINGS, HOTELS, PAYMENTS
from nightaudit.refresh.status import compare_tables
from nightaudit.session import session_settings
from nightaudit.sources.tables import DELETED_COLUMN, SLOT_COLUMN
from nightaudit.warehouse import catalog
from tests.rows import to_row_multiset, make_df, hotel, generate_bookings
from tests.workload import max_sorts_per_query, count_rows_shuffled

STORED, CHANGED = 40_000, 400


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(spark):
    threshold_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    with session_settings(spark, dict.fromkeys(threshold_keys, "-1")):
        yield


@pytest.fixture
def ledger(spark, warehouse_with_hotels):
    """Return a loaded booking table in which 1% of the bookings belong to hotel H2."""
    booking_table = IncrementalBookingTable(warehouse_with_hotels)
    booking_table.load(
        generate_bookings(spark, STORED).withColumn(
            "hotel_id", F.expr("if(booking_id LIKE '%99', 'H2', 'H1')")
        )
    )
    return booking_table


def make_two_hotel_bookings(spark):
    """Generate bookings across two hotels, since Spark needs no shuffle for a constant join key."""
    return generate_bookings(spark, STORED).withColumn(
        "hotel_id", F.expr("if(booking_id LIKE '%9', 'H2', 'H1')")
    )


def make_amended_bookings(spark, total_amount):
    changes = {
        "booking_date": F.expr("booking_date + 1"),
        "total_amount": F.lit(total_amount).cast("decimal(18,2)"),
    }
    return generate_bookings(spark, CHANGED).withColumns(changes)


@pytest.mark.parametrize("most_blocks", [1, 1000], ids=["overfull", "roomy"])
def test_bloom_joins_are_exact_with_duplicate_and_null_keys(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(sieve, "_MOST_BLOCKS", most_blocks)
    df = spark.range(9000).selectExpr(
        "string(nullif(id % 3000, 7)) AS key", "id % 2 AS part", "id % 4 AS value"
    )
    keys_df = spark.range(900).selectExpr(
        "string(nullif(id % 600, 7)) AS key", "id % 3 AS part"
    )
    assert to_row_multiset(sieve.picked(df, keys_df)) == to_row_multiset(
        df.join(keys_df, keys_df.columns, "left_semi")
    )
    assert to_row_multiset(sieve.bloom_anti_join(df, keys_df)) == to_row_multiset(
        df.join(keys_df, keys_df.columns, "left_anti")
    )
    assert to_row_multiset(
        sieve.bloom_anti_join(df, keys_df.filter("part > 5"))
    ) == to_row_multiset(df)


@pytest.mark.parametrize("most_blocks", [1, 1000], ids=["overfull", "roomy"])
def test_flag_matching_keys_keeps_all_rows_and_flags_only_matches(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(sieve, "_MOST_BLOCKS", most_blocks)
    df = spark.range(9000).selectExpr("nullif(id % 3000, 7) AS key", "id % 2 AS value")
    keys_df = spark.range(600).selectExpr("nullif(id, 7) AS key")
    assert to_row_multiset(
        sieve.flag_matching_keys(df, keys_df, "found")
    ) == to_row_multiset(df, "*", "ifnull(key < 600, false)")


def test_load_shuffles_bookings_only_once(spark, warehouse_with_hotels):
    booking_table = IncrementalBookingTable(warehouse_with_hotels)
    assert (
        count_rows_shuffled(
            spark, lambda: booking_table.load(make_two_hotel_bookings(spark))
        )
        < 1.1 * STORED
    )
    assert booking_table.bookings().count() == STORED


def test_merge_does_not_shuffle_batch_for_hotel_join(spark, warehouse_with_hotels):
    booking_table = IncrementalBookingTable(warehouse_with_hotels)
    booking_table.load(generate_bookings(spark, CHANGED))
    # Each row is shuffled three times: for the slot lookup, deduplication and the join to the stored version.
    assert (
        count_rows_shuffled(
            spark, lambda: booking_table.merge(make_two_hotel_bookings(spark))
        )
        < 3.5 * STORED
    )
    assert booking_table.bookings().count() == STORED


def test_load_writes_files_in_slot_order_without_extra_sort_after_deduplication(
    spark, warehouse_with_hotels
):
    booking_table = IncrementalBookingTable(warehouse_with_hotels)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2m"}):
        assert (
            max_sorts_per_query(
                spark, lambda: booking_table.load(make_two_hotel_bookings(spark))
            )
            == 2
        )
    slots_per_file = [
        pq.read_table(file)[SLOT_COLUMN].to_pylist()
        for file in Path(booking_table.table.path).glob("v*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == STORED and all(
        slots == sorted(slots) for slots in slots_per_file
    )


@pytest.mark.parametrize(
    "limit", ["-1", "4k"], ids=["many missing hotels", "few missing hotels"]
)
def test_orphan_bookings_become_tombstones_when_hotel_table_is_large(
    spark, warehouse, limit
):
    def make_batch(day):
        hotel_id_expr = (
            f"concat(' H', nullif((int(substr(booking_id, 2)) + {day}) % 5050, 7))"
        )
        changes = {
            "hotel_id": F.expr(hotel_id_expr),
            "booking_date": F.expr(f"booking_date + {day}"),
        }
        return generate_bookings(spark, 9000 - 1000 * day).withColumns(changes)

    columns = (
        "concat('H', id) hotel_id",
        "md5(string(id)) hotel_name",
        "'Delhi' city",
        "int(id % 99) total_rooms",
    )
    warehouse.store_clean(HOTELS, spark.range(5000).selectExpr(*columns))
    booking_table = IncrementalBookingTable(warehouse)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        booking_table.load(make_batch(0).union(make_batch(1)))
        booking_table.merge(make_batch(3))
    deduplicated_df = silver.deduplicate_by_key(
        BOOKINGS,
        silver.normalised(
            BOOKINGS, make_batch(0).union(make_batch(1)).union(make_batch(3))
        ),
    )
    expected_df = silver.with_validity(
        BOOKINGS, deduplicated_df, warehouse.hotels, warehouse.rules
    )
    assert to_row_multiset(
        booking_table.table.entries(), *deduplicated_df.columns, f"NOT {DELETED_COLUMN}"
    ) == to_row_multiset(expected_df)
    assert len(list(Path(booking_table.table.path).glob("[!_]*"))) == len(
        booking_table.table.versions()
    )


def test_merge_and_read_avoid_full_table_shuffle(spark, ledger):
    def merge_and_read():
        ledger.merge(make_amended_bookings(spark, 1))
        assert to_row_multiset(
            ledger.bookings(), "count(*)", "count_if(total_amount = 1)"
        ) == {(STORED, CHANGED): 1}

    assert count_rows_shuffled(spark, merge_and_read) < STORED / 4


def test_dropping_hotel_avoids_full_table_shuffle(spark, ledger):
    invalid_hotel_df = make_df(
        spark, HOTELS.schema, [hotel(hotel_id="H2", total_rooms=900)]
    )
    assert (
        count_rows_shuffled(
            spark, lambda: update_silver(ledger.warehouse, hotels=invalid_hotel_df)
        )
        < STORED / 4
    )
    assert to_row_multiset(ledger.bookings(), "hotel_id") == {("H1",): STORED - CHANGED}


def test_incremental_revenue_update_avoids_full_table_shuffle(spark, ledger):
    def merge_and_catch_up():
        ledger.merge(make_amended_bookings(spark, 0))
        rollup.catch_up()

    rollup = RevenueRollup(ledger, catalog.LIVE_HOTEL_REVENUE)
    rollup.catch_up()
    assert count_rows_shuffled(spark, merge_and_catch_up) < STORED / 4
    assert to_row_multiset(rollup.read(), "sum(total_revenue)") == {
        (3000 * (STORED - CHANGED),): 1
    }


def test_compare_tables_avoids_full_table_shuffle(spark):
    common_df = spark.range(0, 10 * STORED, numPartitions=2).selectExpr(
        "id AS a", "id AS b"
    )
    left_df = common_df.union(spark.sql("VALUES (1L, NULL), (2L, 2L), (NULL, NULL)"))
    right_df = common_df.union(spark.sql("VALUES (NULL, 1L), (NULL, NULL)"))

    def compare():
        assert to_row_multiset(compare_tables({"t": left_df}, {"t": right_df})) == {
            ("t", 10 * STORED + 3, 10 * STORED + 2, 2): 1
        }

    assert count_rows_shuffled(spark, compare) < STORED


def test_booking_deletes_cascade_to_payments_without_full_table_shuffle(spark, ledger):
    columns = (
        "*",
        "booking_id payment_id",
        "'Paid' payment_status",
        "total_amount paid_amount",
    )
    ledger.warehouse.store_clean(
        PAYMENTS,
        generate_bookings(spark, STORED).selectExpr(*columns).to(PAYMENTS.schema),
    )
    assert (
        count_rows_shuffled(
            spark,
            lambda: update_silver(
                ledger.warehouse, bookings=make_amended_bookings(spark, -1)
            ),
        )
        < STORED / 2
    )
    assert ledger.warehouse.payments.count() == STORED - CHANGED
