"""Load manifests, step status and snapshot comparisons, computed from the stored warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from nightaudit.operators.frames import literal_frame, count_table_rows, union_by_name
from nightaudit.refresh.bronze import DatasetLoad
from nightaudit.schemas import BIGINT, TEXT, build_schema
from nightaudit.warehouse import Warehouse, catalog
from nightaudit.warehouse.run_log import (
    BUILD_GOLD,
    BUILD_SILVER,
    FAILED,
    LOAD_BRONZE,
    SUCCESS,
    STEP_DATASET_LABELS,
    Run,
)

_NUM_BUCKETS = 1024


def build_load_manifest(
    warehouse: Warehouse, loads: Sequence[DatasetLoad]
) -> DataFrame:
    """Compute control totals (rows, nulls, characters) per table of a successful load, to reconcile with the source."""
    totals = []
    for load_order, load in enumerate(loads, start=1):
        schema = load.entity.schema
        null_count_expr = " + ".join(
            f"count_if({name} IS NULL)" for name in schema.names
        )
        char_count_expr = " + ".join(
            f"zeroifnull(sum(length({field.name})))"
            for field in schema
            if field.dataType == TEXT
        )
        table_totals = (
            warehouse.bronze(load.entity)
            .read()
            .agg(
                F.lit(load.entity.dataset).alias("dataset"),
                F.lit(load_order).alias("load_order"),
                F.lit(SUCCESS).alias("status"),
                F.count("*").alias("row_count"),
                F.expr(null_count_expr).alias("null_cells"),
                F.expr(char_count_expr).alias("text_chars"),
                F.lit(load.checksum).alias("checksum"),
            )
        )
        totals.append(table_totals)
    return union_by_name(totals)


def summarize_step_status(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return each step's success and failure counts, its layer's row count and, for silver, the run's reject count."""
    layers = {
        LOAD_BRONZE: catalog.BRONZE.values(),
        BUILD_SILVER: catalog.SILVER.values(),
        BUILD_GOLD: catalog.GOLD,
    }
    counts = count_table_rows(
        {
            **warehouse.tables(chain(*layers.values())),
            "rejects": warehouse.rejects.of_run(run),
        }
    )
    layer_counts = []
    for step, layer in layers.items():
        stored_rows = sum(counts.get(entry.name, 0) for entry in layer)
        layer_counts.append(
            (
                step,
                STEP_DATASET_LABELS[step],
                stored_rows,
                counts["rejects"] if step == BUILD_SILVER else None,
            )
        )
    counts_schema = build_schema(
        step=TEXT, dataset=TEXT, stored_rows=BIGINT, rejected_rows=BIGINT
    )
    outcomes = (
        warehouse.run_events()
        .groupBy("step", "dataset")
        .agg(
            F.count_if(F.col("status") == SUCCESS).alias("successes"),
            F.count_if(F.col("status") == FAILED).alias("failures"),
        )
    )
    joined = literal_frame(warehouse.spark, layer_counts, counts_schema).join(
        outcomes, ["step", "dataset"], "left"
    )
    summary = joined.select(
        "step", "successes", "failures", "stored_rows", "rejected_rows"
    )
    return summary.fillna(0, ["successes", "failures"])


def compare_tables(
    first: Mapping[str, DataFrame], second: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's row count in both snapshots and the number of rows missing or changed in the second.

    Rows are compared by a 128-bit digest of all columns. The comparison is null-safe and counts duplicates. Digests
    are first summed per bucket on the map side, and only those in buckets whose sums differ are shuffled.
    """
    spark = next(iter(first.values())).sparkSession
    occurrences = [
        _count_row_occurrences(name, df, second[name]) for name, df in first.items()
    ]
    zero_rows = [(name, 0, 0) for name in first]
    default_counts = literal_frame(
        spark, zero_rows, build_schema(table_name=TEXT, _first=BIGINT, _second=BIGINT)
    )
    return (
        union_by_name([*occurrences, default_counts])
        .groupBy("table_name")
        .agg(
            F.sum("_first").alias("rows_after_first"),
            F.sum("_second").alias("rows_after_second"),
            F.sum(F.expr("greatest(_first - _second, 0)")).alias("rows_lost"),
        )
    )


def _count_row_occurrences(
    table_name: str, first: DataFrame, second: DataFrame
) -> DataFrame:
    """Count each row's occurrences in both snapshots. Rows in an unchanged bucket are counted together."""
    signed_rows = first.selectExpr("struct(*) AS row", "1L AS sign").union(
        second.selectExpr("struct(*)", "-1L")
    )
    digests = signed_rows.select(
        "sign", *_row_digest_columns(signed_rows.schema["row"].dataType)
    )
    bucketed = digests.withColumn("bucket", F.col("low").bitwiseAND(_NUM_BUCKETS - 1))
    count_exprs = F.expr("count_if(sign > 0) AS _first"), F.expr(
        "count_if(sign < 0) AS _second"
    )
    digest_chunks = (
        f"shiftright(shiftleft({half}, {shift}), 32)"
        for half in ("low", "high")
        for shift in (0, 32)
    )
    sums_match = " AND ".join(
        f"try_sum(sign * {term}) <=> 0" for term in ("1", *digest_chunks)
    )
    buckets = bucketed.groupBy("bucket").agg(
        *count_exprs, F.expr(sums_match).alias("unchanged")
    )
    diff_candidates = bucketed.join(
        F.broadcast(buckets.filter("NOT unchanged")), "bucket", "left_semi"
    )
    counts = union_by_name(
        [
            buckets.filter("unchanged"),
            diff_candidates.groupBy("low", "high").agg(*count_exprs),
        ]
    )
    return counts.select("_first", "_second", F.lit(table_name).alias("table_name"))


def _row_digest_columns(schema: StructType) -> list[Column]:
    """Return the two 64-bit halves of the ``row`` digest. Spark's hashes skip nulls, so null positions are hashed too."""
    hash_inputs = []
    for field in schema:
        value = F.col("row")[field.name]
        hash_inputs += [F.isnull(value), value]
        if isinstance(field.dataType, (ArrayType, StructType)):
            hash_inputs.append(F.to_json(value))
    return [
        F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("low", "high")
    ]
