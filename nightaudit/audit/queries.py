"""Queries over the run log and the reject table of a warehouse or an extract folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightaudit.audit import archive, quarantine, runs
from nightaudit.warehouse import Warehouse, open_data


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """List every logged event with its message, newest first."""
    return runs.history(open_data(spark, folder).run_events())


def bronze_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """List every load event with its row count and checksum prefix, newest first."""
    return runs.get_load_history(open_data(spark, folder).run_events())


def run_step_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report failure rate, last success, and median and p95 duration per step and dataset."""
    return runs.summarize_step_health(open_data(spark, folder).run_events())


def load_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each load with the previous one to detect stale files and jumps in row count."""
    return runs.compare_consecutive_loads(open_data(spark, folder).run_events())


def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Count reject records by reason across all runs."""
    return quarantine.count_by_reason(open_data(spark, folder).reject_history())


def recurring_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Find source rows rejected in multiple runs."""
    return quarantine.find_recurring_rejects(open_data(spark, folder).reject_history())


def reject_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that quarantined far more rows of a table than is usual."""
    return quarantine.detect_reject_spikes(open_data(spark, folder).reject_history())


def reject_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Revalidate quarantined bookings against the current rules and hotels."""
    source = open_data(spark, folder)
    return quarantine.revalidate_bookings(
        source.reject_history(), source.hotels, source.rules
    )


def audit_archive(
    spark: SparkSession, folder: str, before: datetime = datetime(2026, 6, 1)
) -> DataFrame:
    """Dry-run archiving on a copy of the audit tables, twice to exercise idempotency, and count rows per run."""
    source = open_data(spark, folder)
    warehouse = Warehouse.temporary(spark)
    warehouse.rejects.adopt(source.reject_history())
    warehouse.run_log.adopt(source.run_events())
    for _ in range(2):
        archive.archive_runs(warehouse, before)
    return archive.count_rows_by_run(warehouse)
