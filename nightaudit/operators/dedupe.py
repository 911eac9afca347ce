"""Deduplication that avoids shuffling all duplicates of a row to one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    hash_col: str | None = None,
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark applies the window group limit both before and after the shuffle, so each input partition shuffles at most
    one row per key, regardless of the number of duplicates. The key hash is the first sort column because Spark
    compares an 8-byte prefix before the full row, and IDs like ``BK0000121575`` share a common prefix. A hash wider
    than 32 bits would only increase shuffle size.

    ``hash_col`` names a column with a precomputed hash of the keys. If given, each output partition is sorted by it.
    """
    row_number = F.row_number().over(
        Window.partitionBy(hash_col or F.hash(*keys), *keys).orderBy(*order_by)
    )
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch (several thousand rows), without a shuffle.

    Streaming ``dropDuplicates`` shuffles every row before dropping any. This adds the missing map-side deduplication.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
