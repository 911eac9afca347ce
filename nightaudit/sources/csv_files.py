"""Read CSV files into an explicit schema by header name, and write them without losing values."""

from __future__ import annotations

import csv
import re
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructField,
    StructType,
)

from nightaudit.functions.parsing import NULL_TOKENS, cast_or_fail, without_null_tokens
from nightaudit.schemas import TEXT, build_schema
from nightaudit.sources.csv_lines import ScannedLines, with_block_metadata
from nightaudit.sources.csv_text import CsvInputError, split_fields
from nightaudit.sources.file_streams import create_file_stream_reader
from nightaudit.sources.scratch import create_scratch_folder
from nightaudit.sources.storage import Location, ManagedFolder

_SAMPLE_BYTES = 64 * 1024
_EXPORTED_PART_PATTERN = re.compile(r"result-(\d+)\.csv")
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvOptions:
    """Parsing options for a CSV source. ``date_format`` is a Spark pattern for dates not in ``yyyy-MM-dd`` format."""

    date_format: str | None = None
    null_tokens: tuple[str, ...] = NULL_TOKENS


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Read a CSV file, or a folder of part files with headers, into ``schema``. See ``parse_typed_rows`` for the rules."""
    return parse_typed_rows(scan_input(spark, path), schema, options)


def scan_input(spark: SparkSession, path: str) -> ScannedLines:
    """Run the first pass over a file or folder, computing its checksum. Raise if the input is missing or empty."""
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"Missing input: {path}")
    files = (Location(spark, file.path) for file in location.data_files() if file.size)
    sample = next((file.read_start(_SAMPLE_BYTES) for file in files), b"")
    # Either separator yields the same records, but a file containing only the other would be read as one huge line.
    separator = "\r" if re.match(rb"[\r\n]*[^\r\n]+\r+[^\r\n]", sample) else "\n"
    scanned = ScannedLines.of(
        with_block_metadata(spark.read.text(path, lineSep=separator)), separator
    )
    if not scanned.files:
        raise CsvInputError(f"Empty input: {path}")
    return scanned


def parse_typed_rows(
    scanned: ScannedLines, schema: StructType, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Parse scanned CSV records into a DataFrame with the given schema.

    Columns are resolved by name for each file. Missing columns, missing trailing fields and null tokens become null.
    A missing header, unknown column or unclosed quote raises immediately. A value that cannot be cast, or a record
    with more fields than its header, fails the Spark job that reads it.
    """
    headers = scanned.headers()
    positions_by_file = {
        file: _resolve_column_positions(file, headers.get(file), schema)
        for file in scanned.files
    }
    records = scanned.records(positions_by_file).withColumn(
        "fields", split_fields(F.col("record"))
    )
    error_message = F.concat(
        F.lit("A record is longer than the header: "), F.col("record")
    )
    has_valid_length = F.expr("size(fields) <= array_max(layout) + 1")
    aligned_fields = F.when(
        has_valid_length, _align_fields_to_schema(options.null_tokens)
    ).otherwise(F.raise_error(error_message))
    string_cols = (F.col("texts")[i].alias(name) for i, name in enumerate(schema.names))
    string_df = records.withColumn("texts", aligned_fields).select(*string_cols)
    return string_df.select(
        *(_cast_column(column, options.date_format) for column in schema)
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from CSV files as they land in a folder. Parse each micro-batch with ``parse_batch``."""
    return with_block_metadata(
        create_file_stream_reader(spark, build_schema(value=TEXT)).text(
            folder, lineSep="\n"
        )
    )


def parse_batch(
    lines: DataFrame, schema: StructType, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Parse a ``stream_lines`` micro-batch into ``schema``, using the same parser and validation as ``read_csv``."""
    return parse_typed_rows(ScannedLines.of(lines, "\n"), schema, options)


def write_csv(df: DataFrame, folder: str, rows_per_file: int = 0) -> None:
    """Write CSV part files with headers to a new folder in parallel.

    Nulls become empty fields and whitespace is preserved. Nested values are written as JSON and binary values as hex.
    """
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    string_df = positional_df.select(
        *(
            _cast_to_string(F.col(field.name), field.dataType).alias(field.name)
            for field in positional_df.schema
        )
    )
    # With a single column, a null would produce a blank line, which is skipped on read. Empty strings are quoted.
    output_df = string_df.fillna("") if len(df.columns) == 1 else string_df
    output_df.toDF(*df.columns).write.options(
        **_DIALECT, maxRecordsPerFile=rows_per_file
    ).csv(folder)


def export_csv(summary: DataFrame, path: str, order_by: str) -> None:
    """Write a small summary table as a single sorted CSV file, overwriting any previous export.

    A single task writes the file, so use this only for tables whose row count does not grow with the input.
    """
    spark = summary.sparkSession
    parts_folder = create_scratch_folder(spark, "export") / "parts"
    write_csv(summary.repartition(1).sortWithinPartitions(order_by), parts_folder.path)
    (part_file,) = parts_folder.data_files()
    Location(spark, part_file.path).copy_to(Location(spark, path))


def export_parts(df: DataFrame, folder: str) -> None:
    """Write a table of any size as part files numbered from ``result-000000.csv``, overwriting any previous export.

    Existing parts are overwritten only after all new parts are staged. Leftover parts from a larger export are
    truncated to the header, and other files in the folder are left untouched.
    """
    spark = df.sparkSession
    target = Location(spark, folder)
    staging = ManagedFolder(spark, folder, "_staging")
    try:
        write_csv(df, (staging / "parts").path)
        write_csv(df.limit(0), (staging / "header").path)
        part_names = sorted(
            (file.name for file in (staging / "parts").data_files()),
            key=lambda name: (len(name), name),
        )
        for index, name in enumerate(part_names):
            staging.hand_over(f"parts/{name}", target / f"result-{index:06d}.csv")
        (header_file,) = (staging / "header").data_files()
        for file in list(target.data_files()):
            part_match = _EXPORTED_PART_PATTERN.fullmatch(file.name)
            if part_match and int(part_match[1]) >= len(part_names):
                Location(spark, header_file.path).copy_to(target / file.name)
    finally:
        staging.discard()


def _resolve_column_positions(
    file: str, header: str | None, schema: StructType
) -> list[int]:
    """Return the index of each schema column in the file's header, or -1 if the column is missing."""
    if not header:
        raise CsvInputError(f"Empty input: {file}")
    try:
        names = next(csv.reader([header]))
    except csv.Error as error:
        raise CsvInputError(f"Unreadable header in {file}") from error
    invalid_names = [
        name
        for index, name in enumerate(names)
        if name not in schema.names or name in names[:index]
    ]
    if invalid_names or header.count('"') % 2:
        raise CsvInputError(
            f"Unknown or repeated columns {invalid_names or names[-1:]} in {file}"
        )
    return [names.index(name) if name in names else -1 for name in schema.names]


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(value, {"ignoreNullFields": "false"})
    return F.hex(value) if isinstance(data_type, BinaryType) else value.cast(TEXT)


@cache
def _align_fields_to_schema(null_tokens: tuple[str, ...]) -> Column:
    # One expression per column would push Spark's generated method past the JVM's 8,000-byte JIT compilation limit.
    return F.transform(
        "layout",
        lambda position: without_null_tokens(F.get("fields", position), null_tokens),
    )


@cache
def _cast_column(column: StructField, date_format: str | None) -> Column:
    return cast_or_fail(F.col(column.name), column, date_format).alias(column.name)
