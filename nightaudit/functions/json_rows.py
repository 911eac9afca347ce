"""Serialize and parse rows as JSON objects, the format the reject table uses to store rows from any table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from nightaudit.functions.parsing import cast_or_null
from nightaudit.functions.predicates import all_of
from nightaudit.schemas import TEXT, build_schema

# Anchored at the end of the previous match. Captures the text before the next unquoted number, then the number.
_NEXT_JSON_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-])*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def row_to_json(schema: StructType) -> Column:
    """Serialize the schema's columns as one JSON object, keeping null fields and full timestamp precision."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.to_json(F.struct(*schema.names), options)


def with_json_fields(
    df: DataFrame, json_col: str, schema: StructType, flag_col: str
) -> DataFrame:
    """Replace a column of possibly malformed JSON with the schema's columns and a boolean ``flag_col``.

    The flag is true if the text is exactly one JSON object whose dates and numbers cast losslessly to their types.
    Missing fields are null, unknown fields are ignored, and duplicate keys take the last value. Numbers are quoted
    before parsing, so they are validated, and read into string columns, exactly as written.
    """
    string_schema = build_schema(**dict.fromkeys(schema.names, TEXT))
    payload = F.col(json_col)
    parsed = df.withColumns(
        {
            json_col: _parse_single_json_value(
                F.regexp_replace(payload, _NEXT_JSON_NUMBER_PATTERN, '$1"$2"'),
                string_schema,
            ),
            "_besides_numbers": F.from_json(
                F.regexp_replace(payload, _NEXT_JSON_NUMBER_PATTERN, "$1null"),
                string_schema,
            ),
        }
    )

    def cast_field(name: str, data_type: DataType) -> Column:
        if not isinstance(data_type, NumericType):
            return cast_or_null(payload[name], data_type)
        return F.when(
            F.col("_besides_numbers")[name].isNull(),
            _parse_exact_number(payload[name], data_type),
        )

    typed = parsed.withColumns(
        {field.name: cast_field(field.name, field.dataType) for field in schema}
    )
    cast_checks = [F.isnotnull(name) | payload[name].isNull() for name in schema.names]
    return typed.withColumn(flag_col, payload.isNotNull() & all_of(cast_checks)).drop(
        json_col, "_besides_numbers"
    )


def _parse_single_json_value(text: Column, data_type: DataType) -> Column:
    """Parse exactly one JSON value as ``data_type``; return null on a type mismatch or trailing content.

    Spark's parser stops after the first value. Wrapping the text in square brackets makes trailing content either fail
    the parse or become a second element. Content that closes the bracket itself is caught by a second parse without
    the brackets, since it cannot also close a curly brace.
    """

    def parse_wrapped(prefix: str, suffix: str, value_type: DataType) -> Column:
        wrapped = F.concat(F.lit('{"value":' + prefix), text, F.lit(suffix + "}"))
        parsed = F.array(
            F.from_json(
                wrapped,
                build_schema(value=value_type, damaged=TEXT),
                _STRICT_JSON_OPTIONS,
            )
        )
        return F.get(F.filter(parsed, lambda record: record["damaged"].isNull()), 0)[
            "value"
        ]

    values = F.array(parse_wrapped("[", "]", ArrayType(data_type)))
    is_enclosed = ~text.contains("]") | parse_wrapped("", "", data_type).isNotNull()
    return F.when(
        is_enclosed,
        F.get(F.flatten(F.filter(values, lambda elements: F.size(elements) == 1)), 0),
    )


def _parse_exact_number(text: Column, data_type: NumericType) -> Column:
    """Parse a JSON number as ``data_type``; return null on overflow or significant digits beyond the type's scale."""
    scale = getattr(data_type, "scale", 0)
    integer_part, fraction, exponent = (
        F.regexp_extract(text, r"(\d+)\.?(\d*)[eE]?(.*)", group) for group in (1, 2, 3)
    )
    significant_digits = F.rtrim(F.concat(integer_part, fraction), F.lit("0"))
    exponent_value = (
        F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    )
    required_scale = (
        F.length(significant_digits) - F.length(integer_part) - exponent_value
    )
    number = F.when(significant_digits == "", 0).when(
        required_scale <= scale, text.try_cast(f"decimal(38,{scale})")
    )
    return number.try_cast(data_type)
