"""Queries over the landed files of an extract folder, plus a database round-trip check for a raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightaudit.landing import deliveries, files
from nightaudit.plans.entities import BOOKINGS, HOTELS, PAYMENTS
from nightaudit.sources.database import Database
from nightaudit.warehouse import Extract, Warehouse, catalog, open_data


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all landed hotel files into string columns, regardless of quoting, line endings and column order."""
    return files.parse_text_records(Extract(spark, folder).landed_files(), HOTELS)


def csv_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each landed file against its dataset's schema and report the reason for any failure."""
    validated = files.validate_files(Extract(spark, folder).landed_files())
    return validated.select("file_id", "dataset", "verdict", "record_count")


def bronze_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Load all valid booking files into one typed bronze table and return its rows with their source file ID."""
    table = Warehouse.temporary(spark).table(catalog.LANDED[BOOKINGS])
    table.replace(
        files.parse_typed_records(Extract(spark, folder).landed_files(), BOOKINGS)
    )
    return table.read()


def bronze_delivery_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load status per delivery and dataset, showing where each load stops."""
    return deliveries.get_delivery_outcomes(Extract(spark, folder).landed_files())


def landed_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's distinct headers, showing when a source dropped or added a column."""
    return files.summarize_headers(Extract(spark, folder).landed_files())


def file_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and SHA-256 of each landed file, and the earliest file with the same content."""
    return files.fingerprint_files(Extract(spark, folder).landed_files())


def run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of the run log with a load event appended for every landed file."""
    data = Extract(spark, folder)
    run_log = Warehouse.temporary(spark).run_log
    run_log.adopt(data.run_events())
    run_log.append(deliveries.build_load_events(data.landed_files()))
    return run_log.read()


def database_roundtrip(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Load raw payments into a database twice and read them back, as an acceptance check.

    The result equals the raw table only if the database preserves every value and a reload overwrites the earlier load.
    """
    database = database or Database.from_session(spark)
    payments = open_data(spark, folder).raw(PAYMENTS)
    table = "payments_raw_roundtrip"
    for _ in range(2):
        database.replace(table, payments)
    return database.query(f"SELECT * FROM {table}", split_on="payment_date").to(
        PAYMENTS.schema
    )
