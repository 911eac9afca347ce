"""Test data factories. Each row factory returns valid defaults, so tests override only the relevant fields."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from nightaudit import schemas
from nightaudit.plans.entities import ENTITIES

EXTRACT_SCHEMAS = {
    **{entity.dataset: entity.schema for entity in ENTITIES},
    "booking_feed": schemas.BOOKING_FEED,
    "hotel_feed": schemas.HOTEL_FEED,
    "csv_files": schemas.LANDED_FILES,
    "past_run_log": schemas.RUN_LOG,
    "past_rejects": schemas.REJECTED_ROWS,
}
# Session settings that disable broadcast joins and AQE, including its skew join handling.
NO_AQE_OR_BROADCAST = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def hotel(**changes) -> dict:
    return {
        "hotel_id": "H1",
        "hotel_name": "Lakeside",
        "city": "Delhi",
        "total_rooms": 100,
    } | changes


def room_type(**changes) -> dict:
    return {
        "room_type_id": "R1",
        "hotel_id": "H1",
        "room_type": "Suite",
        "base_rate": 5000,
    } | changes


def booking(**changes) -> dict:
    return {
        "booking_id": "B1",
        "hotel_id": "H1",
        "city": "Delhi",
        "room_type": "Suite",
        "booking_date": "2025-08-01",
        "checkin_date": "2025-08-10",
        "checkout_date": "2025-08-13",
        "nights": 3,
        "booking_channel": "Direct",
        "market_segment": "Leisure",
        "booking_status": "Confirmed",
        "room_price_per_night": 1000,
        "total_amount": 3000,
    } | changes


def payment(**changes) -> dict:
    defaults = {
        "payment_id": "P1",
        "booking_id": "B1",
        "payment_status": "Paid",
        "paid_amount": 3000,
    }
    return defaults | {"payment_date": "2025-08-02"} | changes


def room_count(**changes) -> dict:
    return {
        "hotel_id": "H1",
        "date": "2025-08-10",
        "available_rooms": 100,
        "occupied_rooms": 60,
    } | changes


def message(**changes) -> dict:
    envelope = {
        "message_id": 1,
        "sent_at": "2025-08-01 09:00:00",
        "received_at": "2025-08-01 09:00:05",
    }
    return envelope | booking() | changes


def landed_file(**changes) -> dict:
    defaults = {
        "file_id": 1,
        "delivery_id": 1,
        "dataset": "hotels_raw",
        "file_name": "inbox/hotels_raw.csv",
    }
    return (
        defaults
        | {"arrived_at": "2026-03-01 12:00:00", "content": "hotel_id\nH1\n"}
        | changes
    )


def event(**changes) -> dict:
    defaults = {
        "run_id": "20260301T120000Z",
        "step": "load_bronze",
        "dataset": "hotels_raw",
        "status": "success",
    }
    return (
        defaults
        | {"started_at": "2026-03-01 12:00:00", "ended_at": "2026-03-01 12:00:05"}
        | changes
    )


def reject(**changes) -> dict:
    return {
        "rejected_id": 1,
        "run_id": "20260301T120000Z",
        "layer": "silver",
        "source_table": "bronze.bookings_raw",
        "target_table": "silver.bookings",
        "reason": "INVALID_BOOKING_OR_FK",
        "rejected_at": "2026-03-01 12:00:00",
    } | changes


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with `schema`. Dates, timestamps and decimals may be strings; missing columns are null."""

    def coerce_value(value, data_type):
        if isinstance(value, str) and data_type in (schemas.DATE, schemas.UTC_TIME):
            return (date if data_type == schemas.DATE else datetime).fromisoformat(
                value
            )
        return (
            Decimal(value)
            if value is not None and isinstance(data_type, DecimalType)
            else value
        )

    records = [
        {
            field.name: coerce_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def generate_bookings(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate valid bookings with sequential IDs (B0, B1, ...)."""
    defaults = {
        name: F.lit(value).cast(schemas.BOOKINGS[name].dataType)
        for name, value in booking().items()
    }
    return (
        spark.range(num_rows)
        .withColumns(defaults | {"booking_id": F.expr("concat('B', id)")})
        .drop("id")
    )


def to_row_multiset(df: DataFrame, *exprs: str) -> Counter:
    """Collect rows into a Counter of tuples, first selecting `exprs` if given."""
    return Counter(map(tuple, (df.selectExpr(*exprs) if exprs else df).collect()))


def write_extract(
    output_dir: Path,
    tables: Mapping[str, Iterable[Mapping]],
    on_top_of: Path | None = None,
) -> str:
    """Write every extract table as Parquet, prepending the rows of the `on_top_of` extract if given."""
    for name, schema in EXTRACT_SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        if on_top_of:
            table = pa.concat_tables(
                [pq.read_table(on_top_of / f"{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=500)
    return str(output_dir)
