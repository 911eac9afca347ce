"""Helpers for comparing Spark results against DuckDB reference results."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.rows import EXTRACT_SCHEMAS


def run_sql(sql: str, extract_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `extract_dir`."""
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{extract_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, counting duplicates and ignoring row order.

    Doubles are compared to nine significant digits.
    """
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(table) == _get_column_types(
        expected
    ), f"{_get_column_types(table)} is not {_get_column_types(expected)}"
    actual_rows = _to_row_multiset(table)
    expected_rows = _to_row_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra {extra[:3]}, {len(missing)} missing {missing[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _to_row_multiset(table: pa.Table) -> Counter:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )
