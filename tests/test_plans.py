"""Check physical plans for problems that matter at scale but would go unnoticed on small data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from nightaudit import Extract, Rules
from nightaudit.cli.report import discover_queries
from nightaudit.landing import files
from nightaudit.plans import gold, rejects, silver
from nightaudit.plans.entities import BOOKINGS, HOTELS, ROOM_INVENTORY
from nightaudit.quality import queries as quality
from nightaudit.reports import queries as reports
from nightaudit.session import session_settings
from nightaudit.sources.csv_files import read_csv, scan_input

# Simulate cluster-scale data: disable broadcast joins and lower the skewed partition threshold to 20 KB.
NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return Extract(spark, str(data_dir / "sf0.001"))


def test_bookings_are_partially_deduplicated_before_single_shuffle(data, plan_of):
    plan = plan_of(
        silver.deduplicate_by_key(
            BOOKINGS, silver.normalised(BOOKINGS, data.raw(BOOKINGS))
        )
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_inventory_filters_are_pushed_down_to_parquet_scan(spark, data, plan_of):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = plan_of(data.inventory)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(date,2025-07-01\)", plan)


def test_gold_scan_prunes_unused_columns(data, plan_of):
    expected_read_schema = "ReadSchema: struct<checkin_date:date,booking_status:string,total_amount:decimal(18,2)>"
    assert expected_read_schema in plan_of(gold.monthly_revenue(data.raw(BOOKINGS)))


def test_landed_file_is_split_into_records_once(data, plan_of):
    plan = plan_of(files.parse_typed_records(data.landed_files(), BOOKINGS))
    assert plan.count("regexp_extract_all(CASE") == 1


def test_booking_parser_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, capsys
):
    (tmp_path / "bookings.csv").write_text("booking_id\nB1\n")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        read_csv(spark, str(tmp_path), BOOKINGS.schema).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_checksum_hashes_each_line_once(spark, tmp_path, plan_of, monkeypatch):
    (tmp_path / "bookings.csv").write_text("booking_id\nB1\n")
    dataframe_cls, plans = type(spark.range(0)), []
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: plans.append(plan_of(df)) or original_collect(df),
    )
    scan_input(spark, str(tmp_path))
    assert "".join(plans).count("sha2(") == 1


@pytest.mark.parametrize("job", [silver.clean_table, rejects.rejected_rows])
def test_skewed_partition_is_split_when_hotels_cannot_be_broadcast(spark, plan_of, job):
    hotels_df = spark.range(3000).selectExpr(
        "string(id) AS hotel_id",
        "'' AS hotel_name",
        "'Delhi' AS city",
        "50 AS total_rooms",
    )
    inventory_df = spark.range(0, 120_000, numPartitions=16).select(
        F.expr("string(if(id % 3 = 0, 0, id % 3001)) AS hotel_id"),
        F.expr("DATE '2025-07-01' + pmod(hash(id), 184) AS date"),
        F.expr("500 + pmod(hash(id, 1), 500) AS available_rooms"),
        F.expr("pmod(hash(id, 2), 510) AS occupied_rooms"),
    )
    with session_settings(spark, NO_BROADCAST):
        joined_df = job(
            ROOM_INVENTORY,
            inventory_df,
            silver.clean_table(HOTELS, hotels_df, None, Rules()),
            Rules(),
        )
        occupancy_df = gold.monthly_occupancy(joined_df, "hotel_id")
        occupancy_df.collect()
        assert "skew=true" in plan_of(occupancy_df)


@pytest.mark.parametrize("module", [reports, quality], ids=["reports", "quality"])
def test_queries_avoid_cross_joins_python_udfs_and_single_partition_sorts(
    data, plan_of, module
):
    for name, query in discover_queries(module).items():
        plan = plan_of(query(data.spark, data.folder))
        assert not re.search(
            r"Cartesian|NestedLoop|Python|Sort .*\n.*Exchange SinglePartition", plan
        ), name
