"""Parse and validate a table of landed CSV files, one file per row.

A file is accepted or rejected as a whole. Validation runs within the file's own row, so it needs no shuffle.
The validation status is never used in a filter, because Spark would push it down and reparse the file for each check.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.parsing import cast_or_null, without_null_tokens
from nightaudit.functions.predicates import any_of
from nightaudit.functions.text import map_lookup
from nightaudit.operators.joins import lookup_join
from nightaudit.plans.entities import ENTITIES, Entity
from nightaudit.schemas import BIGINT, INT, TEXT
from nightaudit.sources.csv_text import (
    parse_header,
    has_unclosed_quote,
    parse_records,
    strip_byte_order_mark,
)
from nightaudit.sources.scratch import materialize

OK = "ok"
_COLUMN_TYPES = {
    f"{entity.dataset}.{field.name}": field.dataType
    for entity in ENTITIES
    for field in entity.schema
}


def parse_text_records(files: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's files into string columns plus ``file_id``, skipping files with a malformed record."""
    return _extract_records(
        _parse_files(_filter_entity_files(files, entity)), entity, ~_has_bad_record()
    )


def parse_typed_records(files: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's valid files into records cast to its schema, plus ``file_id``."""
    records = _extract_records(
        _parse_files(_filter_entity_files(files, entity)),
        entity,
        _validation_status() == OK,
    )
    return records.withColumns(
        {
            field.name: cast_or_null(F.col(field.name), field.dataType)
            for field in entity.schema
        }
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's validation status as ``verdict``, and a ``record_count`` for files that are ``ok``.

    Invalid files get the first applicable error: ``unknown_dataset``, ``empty``, ``bad_record`` (an unclosed quote or
    more fields than the header), ``unknown_column`` (including duplicate columns) or ``bad_value``.
    """
    validated = _parse_files(files).withColumn("verdict", _validation_status())
    record_count = F.when(F.col("verdict") == OK, F.size("_body")).cast(BIGINT)
    return validated.select(
        *files.columns, "verdict", record_count.alias("record_count")
    )


def summarize_headers(files: DataFrame) -> DataFrame:
    """Report the schema drift, file count and first and last arrival for each distinct header of a known dataset."""
    known_files = files.filter(
        F.col("dataset").isin([entity.dataset for entity in ENTITIES])
    )
    header = parse_header(strip_byte_order_mark(F.col("content"))).alias("header")
    header_stats = known_files.groupBy("dataset", header).agg(
        F.count("*").alias("files"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    expected_columns = map_lookup(
        F.col("dataset"), {entity.dataset: entity.schema.names for entity in ENTITIES}
    )
    return header_stats.select(
        "dataset",
        F.array_join("header", ",").alias("header"),
        F.array_join(F.array_except(expected_columns, "header"), ",").alias(
            "absent_columns"
        ),
        F.array_join(F.array_except("header", expected_columns), ",").alias(
            "unknown_columns"
        ),
        "files",
        "first_seen",
        "last_seen",
    )


def content_checksum() -> Column:
    """Return the SHA-256 of a file's UTF-8 content, including the byte order mark and line endings."""
    return F.sha2("content", 256)


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Return each file's size, checksum and ``first_file_id``, the dataset's earliest file with identical content."""
    fingerprint_cols = [
        F.octet_length("content").cast(BIGINT).alias("size_bytes"),
        content_checksum().alias("checksum"),
    ]
    # Both sides of the join need the checksums, so materialize them to read and hash the contents only once.
    hashed = materialize(
        files.select("file_id", "dataset", *fingerprint_cols, "arrived_at")
    )
    first_file_id = F.min_by("file_id", F.struct("arrived_at", "file_id")).alias(
        "first_file_id"
    )
    return lookup_join(
        hashed,
        hashed.groupBy("dataset", "checksum").agg(first_file_id),
        "dataset",
        "checksum",
    ).drop("arrived_at")


def _filter_entity_files(files: DataFrame, entity: Entity) -> DataFrame:
    return files.filter(F.col("dataset") == entity.dataset)


def _parse_files(files: DataFrame) -> DataFrame:
    """Parse each file, adding ``_unclosed``, ``_header`` (null if empty), ``_types`` (column types) and ``_body``."""
    for columns in _parsing_stages():
        files = files.withColumns(columns)
    return files


@cache
def _parsing_stages() -> tuple[dict[str, Column], ...]:
    content = strip_byte_order_mark(F.col("content"))
    type_names = {
        column: data_type.simpleString() for column, data_type in _COLUMN_TYPES.items()
    }
    return (
        {"_unclosed": has_unclosed_quote(content)},
        {"_records": F.when(~F.col("_unclosed"), parse_records(content))},
        {
            "_header": F.get("_records", 0),
            "_body": F.slice("_records", 2, F.array_size("_records")),
        },
        {
            "_types": F.transform(
                "_header",
                lambda name: map_lookup(F.concat_ws(".", "dataset", name), type_names),
            )
        },
    )


@cache
def _has_bad_record() -> Column:
    return F.col("_unclosed") | F.exists(
        "_body", lambda record: F.size(record) > F.size("_header")
    )


@cache
def _validation_status() -> Column:
    has_duplicate_column = F.size(F.array_distinct("_header")) < F.size("_header")
    has_bad_value = F.exists(
        "_body",
        lambda record: F.array_contains(
            F.zip_with(record, "_types", _is_invalid_for_type), True
        ),
    )
    return (
        F.when(
            ~F.col("dataset").isin([entity.dataset for entity in ENTITIES]),
            "unknown_dataset",
        )
        .when(_has_bad_record(), "bad_record")
        .when(F.isnull("_header"), "empty")
        .when(has_duplicate_column | F.exists("_types", F.isnull), "unknown_column")
        .when(has_bad_value, "bad_value")
        .otherwise(OK)
    )


def _is_invalid_for_type(field: Column, type_name: Column) -> Column:
    cast_types = [
        data_type
        for data_type in dict.fromkeys(_COLUMN_TYPES.values())
        if data_type != TEXT
    ]
    cast_fails = any_of(
        (type_name == data_type.simpleString())
        & cast_or_null(field, data_type).isNull()
        for data_type in cast_types
    )
    return cast_fails & without_null_tokens(field).isNotNull()


def _extract_records(
    parsed: DataFrame, entity: Entity, file_predicate: Column
) -> DataFrame:
    columns = entity.schema.names
    column_indices = [
        (F.array_position("_header", name) - 1).cast(INT).alias(name)
        for name in columns
    ]
    projected = parsed.select(
        "file_id",
        *column_indices,
        F.when(file_predicate, F.col("_body")).alias("_body"),
    )
    # Use explode_outer: with explode, Spark infers a filter on the array and pushes that down too.
    records = projected.select(
        "file_id", *columns, F.explode_outer("_body").alias("_record")
    ).filter("_record IS NOT NULL")
    return records.select(
        "file_id",
        *(without_null_tokens(F.get("_record", name)).alias(name) for name in columns),
    )
