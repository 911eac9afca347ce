"""Bloom filter joins for key sets too large to broadcast, so that most non-matching rows skip the shuffle.

The keys are aggregated into a split block Bloom filter, where each key sets one bit in every word of its block. The
filter is broadcast instead of the keys. Its false positive rate is about 1% up to its maximum size (roughly 64 MB
for 25 million keys) and increases beyond that. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.operators.joins import semi_join, anti_join, lookup_join
from nightaudit.operators.salting import fits_broadcast

_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 24
_MOST_BLOCKS = 2**20


def candidates(rows: DataFrame, keys: DataFrame, count: int | None = None) -> DataFrame:
    """Return the rows that match ``keys`` on all of its columns, possibly with false positives.

    Rows that share a key are kept or dropped together. ``keys`` may have duplicates. Passing its ``count`` saves a scan.
    """
    if fits_broadcast(keys):
        return semi_join(rows, keys.distinct(), *keys.columns)
    return rows.join(*_build_bloom_filter(keys, count), "left_semi")


def picked(rows: DataFrame, keys: DataFrame, count: int | None = None) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, with no false positives. Null keys never match."""
    if count == 0:
        return rows.limit(0)
    candidates_df = rows if fits_broadcast(keys) else candidates(rows, keys, count)
    return semi_join(candidates_df, keys.distinct(), *keys.columns)


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows with no match in ``keys``. ``rows`` may be scanned twice, so it should be materialized."""
    if fits_broadcast(keys):
        return anti_join(rows, keys, *keys.columns)
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, keys)
    return unmatched_df.unionByName(anti_join(candidates_df, keys, *keys.columns))


def flag_matching_keys(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking exact matches in ``keys``, which must be unique. May scan ``rows`` twice."""
    flagged_keys_df = keys.withColumn(flag_col, F.lit(True))
    if fits_broadcast(flagged_keys_df):
        joined_df = lookup_join(rows, flagged_keys_df, *keys.columns)
    else:
        candidates_df, unmatched_df = _split_by_bloom_filter(rows, keys)
        joined_df = unmatched_df.unionByName(
            lookup_join(candidates_df, flagged_keys_df, *keys.columns),
            allowMissingColumns=True,
        )
    return joined_df.withColumn(flag_col, F.isnotnull(flag_col))


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches."""
    blocks_df, might_contain = _build_bloom_filter(keys)
    return rows.join(blocks_df, might_contain, "left_semi"), rows.join(
        blocks_df, might_contain, "left_anti"
    )


def _build_bloom_filter(
    keys: DataFrame, count: int | None = None
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter blocks and the join condition that tests a row's key for possible membership."""
    num_blocks = min(
        (keys.count() if count is None else count) // _KEYS_PER_BLOCK + 1, _MOST_BLOCKS
    )
    # The constant acts as a seed, making this hash independent of the one used to lay out keyed tables.
    hash_expr = f"xxhash64(1, {', '.join(keys.columns)})"
    block_expr = f"shiftright(shiftrightunsigned({hash_expr}, 32) * {num_blocks}, 32)"
    masks = {
        f"_word{i}": f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    }
    word_aggs = (F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    blocks_df = keys.groupBy(F.expr(f"{block_expr} AS _block")).agg(*word_aggs)
    conditions = [
        f"_block = {block_expr}",
        *(f"({word} & {mask}) <> 0" for word, mask in masks.items()),
    ]
    return F.broadcast(blocks_df), F.expr(" AND ".join(conditions))
