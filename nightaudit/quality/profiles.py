"""Column statistics of the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.text import blank_to_null, normalize_key
from nightaudit.operators.frames import (
    explode_labelled_rows,
    literal_frame,
    union_by_name,
)
from nightaudit.operators.heavy_hitters import find_heavy_hitters
from nightaudit.plans.entities import BOOKINGS, ENTITIES, PAYMENTS, Entity
from nightaudit.schemas import BOOLEAN, INT, TEXT, build_schema
from nightaudit.warehouse import HotelData

# 2^14 registers: a relative standard error of about 0.8 percent in at most 16 KB.
_HLL_LG_CONFIG_K = 14


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus blank and padded counts and max length for strings.

    Each table is scanned once and unpivoted, and all metrics are derived from the counts per distinct value.
    The unpivot uses one value column per data type, as casting dates and amounts to strings would dominate the cost.
    """
    data_types = dict.fromkeys(
        [TEXT, *(field.dataType for df in tables.values() for field in df.schema)]
    )
    value_cols = {
        data_type: "text" if data_type == TEXT else f"slot_{i}"
        for i, data_type in enumerate(data_types)
    }
    typed_nulls = {
        col_name: F.lit(None).cast(data_type)
        for data_type, col_name in value_cols.items()
    }
    column_metadata, unpivoted = [], []
    for dataset, df in tables.items():
        values = {}
        for field in df.schema:
            values[len(column_metadata)] = typed_nulls | {
                value_cols[field.dataType]: F.col(field.name)
            }
            column_metadata.append(
                (len(column_metadata), dataset, field.name, field.dataType == TEXT)
            )
        unpivoted.append(df.select(explode_labelled_rows("column_no", values)))

    is_null = " AND ".join(f"{col_name} IS NULL" for col_name in typed_nulls)
    value_counts = (
        union_by_name(unpivoted)
        .groupBy("column_no", *typed_nulls)
        .agg(F.count("*").alias("cells"))
    )
    stats = value_counts.groupBy("column_no").agg(
        F.expr("sum(cells) AS row_count"),
        F.expr(f"sum(cells) FILTER (WHERE {is_null}) AS null_count"),
        F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
        F.expr("sum(cells) FILTER (WHERE trim(text) = '') AS blank_count"),
        F.expr(
            "sum(cells) FILTER (WHERE trim(text) NOT IN ('', text)) AS padded_count"
        ),
        F.expr("max(length(text)) AS max_length"),
    )
    metadata_schema = build_schema(
        column_no=INT, dataset=TEXT, column_name=TEXT, is_text=BOOLEAN
    )
    profile = literal_frame(stats.sparkSession, column_metadata, metadata_schema).join(
        stats, "column_no", "left"
    )
    return profile.selectExpr(
        "dataset",
        "column_name",
        *(
            f"zeroifnull({name}) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ),
        *(
            f"if(is_text, zeroifnull({name}), NULL) AS {name}"
            for name in ("blank_count", "padded_count")
        ),
        "if(is_text, max_length, NULL) AS max_length",
    )


def estimate_key_cardinality(data: HotelData) -> DataFrame:
    """Return the exact count of keyed rows and a HyperLogLog estimate of distinct keys for each raw table."""
    return union_by_name(
        _estimate_distinct_keys(entity, data.raw(entity)) for entity in ENTITIES
    )


def find_hot_keys(
    data: HotelData, min_share: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Find hotel and booking ids with at least ``min_share`` of raw bookings or payments. Missing ids form one key."""
    key_columns = [
        (BOOKINGS, "hotel_id"),
        (BOOKINGS, "booking_id"),
        (PAYMENTS, "booking_id"),
    ]
    keys = union_by_name(
        data.raw(entity).select(
            F.lit(entity.dataset).alias("dataset"),
            F.lit(name).alias("column_name"),
            normalize_key(name).alias("key_value"),
        )
        for entity, name in key_columns
    )
    hot_keys = find_heavy_hitters(
        keys, ["dataset", "column_name"], "key_value", min_share
    )
    return hot_keys.withColumnRenamed("rows", "estimated_rows")


def _estimate_distinct_keys(entity: Entity, raw: DataFrame) -> DataFrame:
    # Inventory has no id column, so use (hotel_id, date) as a composite key.
    key_cols = (
        [blank_to_null(entity.key).alias("id")]
        if entity.key
        else [blank_to_null("hotel_id").alias("id"), "date"]
    )
    keys = raw.select(*key_cols).dropna()
    return keys.agg(
        F.lit(entity.dataset).alias("dataset"),
        F.count("*").alias("keyed_rows"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*keys.columns), _HLL_LG_CONFIG_K)
        ).alias("distinct_keys"),
    )
