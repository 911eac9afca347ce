"""Archive old runs from the reject table and the run log, which otherwise grow without bound."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.dates import timestamp_ntz_literal
from nightaudit.operators.frames import union_by_name
from nightaudit.operators.joins import semi_join, anti_join
from nightaudit.session import run_concurrently
from nightaudit.sources.scratch import staged
from nightaudit.warehouse import Warehouse
from nightaudit.warehouse.audit_folders import (
    RUN_LOG_TABLE,
    REJECTS_TABLE,
    AuditFolders,
    get_archive_path,
)
from nightaudit.warehouse.reject_table import RejectTable
from nightaudit.warehouse.run_log import RunLog


def archive_runs(warehouse: Warehouse, cutoff: datetime) -> int:
    """Archive every run whose latest timestamp is before ``cutoff``, and return the number of runs archived.

    A run's rejects and events are archived together; runs with no timestamps are skipped. All four tables are updated
    atomically, so it is safe to retry after a failure. Must not run concurrently with a refresh.
    """
    spark = warehouse.spark
    rejects = warehouse.reject_history()
    events = warehouse.run_events()
    latest_ts = F.max(F.greatest("rejected_at", "started_at", "ended_at")).alias(
        "latest"
    )
    old_runs = (
        union_by_name([rejects, events])
        .groupBy("run_id")
        .agg(latest_ts)
        .filter(F.col("latest") < timestamp_ntz_literal(cutoff))
    )
    with staged(spark, old_runs.select("run_id").dropna()) as old_run_ids:
        run_count = old_run_ids.count()
        if run_count:
            draft = warehouse.audit_folders.generations.start(is_full=True)
            draft_folders = AuditFolders(spark, draft.folder.path)
            writes = [
                partial(
                    RejectTable(draft_folders).adopt,
                    anti_join(rejects, old_run_ids, "run_id"),
                ),
                partial(
                    RunLog(draft_folders).adopt,
                    anti_join(events, old_run_ids, "run_id"),
                ),
                partial(
                    semi_join(rejects, old_run_ids, "run_id").write.parquet,
                    get_archive_path(draft_folders.root, REJECTS_TABLE),
                ),
                partial(
                    semi_join(events, old_run_ids, "run_id").write.parquet,
                    get_archive_path(draft_folders.root, RUN_LOG_TABLE),
                ),
            ]
            try:
                run_concurrently(spark, writes)
            except Exception:
                draft.discard()
                raise
            draft.publish()
    return run_count


def count_rows_by_run(warehouse: Warehouse) -> DataFrame:
    """Count the live and archived rejects and events for each run."""
    tables = {
        "live_rejects": warehouse.rejects.read(),
        "archived_rejects": warehouse.rejects.archived(),
        "live_events": warehouse.run_log.read(),
        "archived_events": warehouse.run_log.archived(),
    }
    labelled = union_by_name(
        df.select("run_id", F.lit(name).alias("held_in")) for name, df in tables.items()
    )
    return labelled.groupBy("run_id").agg(
        *(F.count_if(F.col("held_in") == name).alias(name) for name in tables)
    )
