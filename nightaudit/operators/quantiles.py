"""Exact quantiles without collecting a group's rows in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
    bucket_width: int | None = None,
) -> DataFrame:
    """Return each group's non-null value count n as ``group_size``, and the value at rank ceil(p * n) per probability.

    Group keys must be non-null. Rows are first aggregated to a count per distinct value, so window size is bounded by
    the column's cardinality. For high-cardinality columns, ``bucket_width`` splits the value range into buckets that
    are ranked in parallel and then offset by the row counts of the preceding buckets.
    """
    counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    if bucket_width is None:
        ranked_df = _with_ranks(counts_df, keys, value_col)
    else:
        bucket_keys = [*keys, "_bucket"]
        counts_df = counts_df.withColumn(
            "_bucket", F.floor(F.col(value_col) / bucket_width)
        )
        buckets_df = _with_ranks(
            counts_df.groupBy(*bucket_keys).agg(F.sum("_rows").alias("_rows")),
            keys,
            "_bucket",
        )
        offsets_df = buckets_df.selectExpr(
            *bucket_keys, "group_size", "_last_rank - _rows AS _below"
        )
        ranked_df = (
            _with_ranks(counts_df, bucket_keys, value_col)
            .drop("group_size")
            .join(offsets_df, bucket_keys)
        )
        ranked_df = ranked_df.withColumn("_last_rank", F.expr("_last_rank + _below"))

    quantiles = []
    for name, probability in probabilities.items():
        reaches_target_rank = (
            F.col("_last_rank") * probability.denominator
            >= F.col("group_size") * probability.numerator
        )
        quantiles.append(
            F.min(F.when(reaches_target_rank, F.col(value_col))).alias(name)
        )
    return ranked_df.groupBy(*keys, "group_size").agg(*quantiles)


def _with_ranks(counts_df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "_last_rank": F.sum("_rows").over(running_window),
            "group_size": F.sum("_rows").over(full_window),
        }
    )
