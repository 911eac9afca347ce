"""Strict casting of CSV fields to declared types.

A plain cast is too lenient for ingestion: it rounds 499.996 up to a valid price and parses ``2025-07`` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
)

# Missing-value markers written by spreadsheets and DataFrame libraries. Matched exactly, without trimming.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_INTEGER_PATTERN = r"\A[+-]?\d+(?:\.0+)?\z"


def without_null_tokens(field: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Replace values that match one of the tokens with null."""
    return F.when(~field.isin(*tokens), field)


def cast_or_null(
    field: Column, data_type: DataType, date_format: str | None = None
) -> Column:
    """Cast the field to ``data_type``, or return null if it cannot be cast losslessly.

    Strings are unchanged. Numbers and dates may be surrounded by spaces. A number is an optional sign, digits and an
    optional fractional part; ``3.0`` is a valid integer. Dates must be ``yyyy-MM-dd`` unless a format is given.
    """
    if isinstance(data_type, StringType):
        return field
    trimmed = F.trim(field)
    if isinstance(data_type, DateType):
        if date_format:
            return F.try_to_date(trimmed, date_format)
        return F.when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed.try_cast(data_type))
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return F.when(
            trimmed.rlike(rf"\A[+-]?\d+(?:\.\d{{1,{data_type.scale}}}0*)?\z"),
            trimmed.try_cast(data_type),
        )
    if isinstance(data_type, (IntegralType, DecimalType)):
        return F.when(
            trimmed.rlike(_INTEGER_PATTERN),
            F.substring_index(trimmed, ".", 1).try_cast(data_type),
        )
    raise TypeError(f"CSV fields cannot be converted to {data_type.simpleString()}")


def cast_or_fail(
    field: Column, target: StructField, date_format: str | None = None
) -> Column:
    """Cast like ``cast_or_null``, but fail the job on an invalid value, reporting the column name and the value."""
    if isinstance(target.dataType, StringType):
        return field
    error_message = F.concat(
        F.lit(f"Value does not fit {target.name} {target.dataType.simpleString()}: "),
        field,
    )
    value = F.coalesce(
        cast_or_null(field, target.dataType, date_format), F.raise_error(error_message)
    )
    return F.when(field.isNotNull(), value)
