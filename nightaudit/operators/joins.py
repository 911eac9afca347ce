"""Skew-tolerant many-to-one joins.

These joins never force a broadcast. Spark broadcasts the lookup side if it is under the session's threshold.
Otherwise it shuffles, and adaptive query execution (AQE) splits skewed partitions of the many side across tasks.

AQE only does so if both inputs come directly from a shuffle and nothing downstream relies on the join's
partitioning, which rules out a plain join next to a ``groupBy`` on the same key. Adding the key's hash to the join
key gives the join its own partitioning, so the skew optimisation always applies and downstream aggregations run
a partial aggregate before shuffling. The hash is also a much better sort prefix than the IDs. It is limited to
32 bits because it is shuffled with every row and does not compress.

If the session's configuration rules out AQE skew handling, hot keys are salted instead, which costs a counting pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.operators.salting import SALT, needs_salt, salt_join_inputs


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    always_salt: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key. Null keys never match."""
    if always_salt or needs_salt(df, lookup_df):
        return _join_on_keys(
            *salt_join_inputs(df, lookup_df, *keys), [*keys, SALT], how
        ).drop(SALT)
    return _join_on_keys(df, lookup_df, keys, how)


def semi_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(*keys), *keys, how="left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is null or not in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(*keys), *keys, how="left_anti")


def flag_matched(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is in ``lookup_df``, which must have one row per key."""
    joined_df = lookup_join(df, lookup_df.selectExpr(key, f"true AS {flag_col}"), key)
    return joined_df.withColumn(flag_col, F.isnotnull(flag_col))


def _join_on_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    lookup_keys = [f"_other_{key}" for key in keys]
    for key, lookup_key in zip(keys, lookup_keys, strict=True):
        lookup_df = lookup_df.withColumnRenamed(key, lookup_key)
    hashed_df = df.withColumn("_hash", F.expr(f"hash({', '.join(keys)})"))
    conditions = [
        f"_hash = hash({', '.join(lookup_keys)})",
        *(f"{key} = _other_{key}" for key in keys),
    ]
    return hashed_df.join(lookup_df, F.expr(" AND ".join(conditions)), how).drop(
        "_hash", *lookup_keys
    )
