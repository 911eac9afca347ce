"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single job, without reading any columns."""
    labelled_df = union_by_name(
        df.select(F.lit(name).alias("table_name")) for name, df in tables.items()
    )
    row_counts = dict(labelled_df.groupBy("table_name").count().collect())
    return {name: row_counts.get(name, 0) for name in tables}


def explode_labelled_rows(
    label_col: str, rows: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Build a ``select`` generator that explodes each input row into one row per entry, with its key in ``label_col``."""
    structs = [
        F.struct(
            F.lit(key).alias(label_col),
            *(value.alias(name) for name, value in columns.items()),
        )
        for key, columns in rows.items()
    ]
    return F.inline(F.array(*structs))


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow embeds them in the plan, so no Python worker is needed."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
