"""Column expressions and row helpers shared by the corpus operators. All are evaluated in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, matching Python's bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of the pattern in order, or an empty array for null text."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(pattern), 0)


def split_words(text: Column | str = "text") -> Column:
    return extract_matches(text, WORD_PATTERN)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(struct: Column) -> Column:
    """Return a ``select`` generator that expands a struct into columns, evaluating it once even if a filter follows."""
    return F.inline(F.array(struct))


def indices(count: Column) -> Column:
    """Return an array from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def pack_row(df: DataFrame, keep: Sequence[str] | None = None) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct(
        *(df[_quote_identifier(name)] for name in keep or df.columns)
    ).alias("row")


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the fields of ``row`` followed by the result columns, which replace fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(f"row.{_quote_identifier(name)}" for name in fields), *result_columns
    )


def literal_table(
    spark: SparkSession, records: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Embed a small table in the query plan as a literal, given a schema such as ``"term string, weight double"``."""
    parsed = F.from_json(F.lit(json.dumps([*records])), f"array<struct<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
