"""Heavy hitter detection that avoids shuffling every distinct value."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_HITTER = 32


def find_heavy_hitters(
    df: DataFrame, group_cols: Sequence[str], value_col: str, min_share: Fraction
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of their group's rows, with their count in ``rows``.

    The first pass builds a fixed-size sketch of row counts per hash bucket. A heavy hitter's bucket must also meet the
    threshold, so the second pass counts only values in those buckets, and the result is exact. ``group_cols`` must have
    low cardinality: up to ``1 / min_share`` buckets per group are broadcast.
    """
    bucketed_df = df.withColumn(
        "_bucket",
        F.pmod(F.xxhash64(value_col), F.lit(int(_BUCKETS_PER_HITTER / min_share))),
    )
    bucket_keys = [*group_cols, "_bucket"]
    meets_threshold = (
        F.col("rows") * min_share.denominator
        >= F.col("_group_rows") * min_share.numerator
    )
    sketch_df = bucketed_df.groupBy(*bucket_keys).agg(F.count("*").alias("rows"))
    heavy_buckets_df = sketch_df.withColumn(
        "_group_rows", F.sum("rows").over(Window.partitionBy(*group_cols))
    ).filter(meets_threshold)
    candidates_df = bucketed_df.join(
        F.broadcast(heavy_buckets_df.drop("rows")), bucket_keys
    )
    counts_df = candidates_df.groupBy(*group_cols, value_col, "_group_rows").agg(
        F.count("*").alias("rows")
    )
    return counts_df.filter(meets_threshold).drop("_group_rows")
