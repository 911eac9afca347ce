"""Shared CLI helpers for argument parsing, session setup and output."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter

from pyspark.sql import DataFrame, SparkSession

from nightaudit.session import build_session, configure_shuffle_partitions
from nightaudit.sources.storage import Location
from nightaudit.warehouse import Warehouse, open_data

PREVIEW_ROWS = 50


def create_parser(description: str, epilog: str | None = None) -> ArgumentParser:
    return ArgumentParser(
        description=description,
        epilog=epilog,
        formatter_class=RawDescriptionHelpFormatter,
    )


def create_warehouse_parser(description: str) -> ArgumentParser:
    parser = create_parser(description)
    parser.add_argument(
        "--warehouse",
        required=True,
        help="root folder of the warehouse, on any Hadoop file system",
    )
    return parser


def create_sized_session(*paths: str | None) -> SparkSession:
    """Create a session with shuffle partitions tuned to the total size of the input paths."""
    spark = build_session()
    configure_shuffle_partitions(
        spark, sum(_get_input_bytes(spark, path) for path in paths if path)
    )
    return spark


def show_preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=80)


def _get_input_bytes(spark: SparkSession, path: str) -> int:
    location = Location(spark, path)
    if not location.exists():
        return 0
    source = open_data(spark, path)
    return (
        source.stored_bytes()
        if isinstance(source, Warehouse)
        else location.total_bytes()
    )
