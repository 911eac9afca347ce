"""Ingestion of source CSV files into typed bronze tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Observation
from pyspark.sql import functions as F

from nightaudit.plans.entities import ENTITIES, Entity
from nightaudit.session import cancellable_jobs
from nightaudit.sources.csv_files import CsvOptions, scan_input, parse_typed_rows
from nightaudit.sources.versions import Draft
from nightaudit.warehouse import Warehouse
from nightaudit.warehouse.run_log import (
    FAILED,
    LOAD_BRONZE,
    LOADED_MESSAGE,
    SUCCESS,
    Run,
    StepRecord,
)


@dataclass(frozen=True)
class DatasetLoad:
    """Result of loading one dataset. A failed load has an ``error``, and a checksum if the input was readable."""

    entity: Entity
    path: str
    checksum: str | None
    row_count: int | None = None
    draft: Draft | None = None
    error: Exception | None = None


def load_bronze(
    warehouse: Warehouse,
    input_dir: str,
    run: Run | None = None,
    options: CsvOptions = CsvOptions(),
) -> list[DatasetLoad]:
    """Replace the five bronze tables from ``<input_dir>/<dataset>.csv``, each a file or a directory of part files.

    Inputs are parsed concurrently, so that a small one does not leave the cluster idle, and published in order.
    Each row count and checksum is logged before the next table is published, so progress is recorded even if the job
    is killed. The first missing or invalid input logs and raises an error: its table and all later ones are left
    unchanged, and their jobs are cancelled.
    """
    jobs = [
        partial(
            _stage_dataset,
            warehouse,
            entity,
            f"{input_dir}/{entity.dataset}.csv",
            options,
        )
        for entity in ENTITIES
    ]
    loads, futures = [], []
    with warehouse.run_log.step(
        run or warehouse.run_log.start_run(), LOAD_BRONZE
    ) as record:
        try:
            with cancellable_jobs(warehouse.spark, jobs) as futures:
                for future in futures:
                    loads.append(future.result())
                    _publish_dataset(loads[-1], record)
        finally:
            for unpublished in (future.result() for future in futures[len(loads) :]):
                if unpublished.draft:
                    unpublished.draft.discard()
        record.message = f"Loaded {sum(load.row_count for load in loads)} rows into {len(loads)} bronze tables"
    return loads


def reload_table(
    warehouse: Warehouse, entity: Entity, path: str, options: CsvOptions = CsvOptions()
) -> DatasetLoad:
    """Replace one bronze table in a new run. On invalid input, log and raise the error, leaving the table unchanged."""
    record = StepRecord(warehouse.run_log, warehouse.run_log.start_run(), LOAD_BRONZE)
    load = _stage_dataset(warehouse, entity, path, options)
    _publish_dataset(load, record)
    return load


def _publish_dataset(load: DatasetLoad, record: StepRecord) -> None:
    dataset = load.entity.dataset
    if load.error:
        record.note(dataset, FAILED, str(load.error), None, load.checksum)
        load.error.add_note(f"The load stopped at {dataset}, read from {load.path}")
        raise load.error
    load.draft.publish()
    record.note(
        dataset,
        SUCCESS,
        LOADED_MESSAGE % (load.row_count, dataset, load.path),
        load.row_count,
        load.checksum,
    )


def _stage_dataset(
    warehouse: Warehouse, entity: Entity, path: str, options: CsvOptions
) -> DatasetLoad:
    checksum = None
    try:
        scanned = scan_input(warehouse.spark, path)
        checksum, observation = scanned.checksum, Observation()
        df = parse_typed_rows(scanned, entity.schema, options).observe(
            observation, F.count("*").alias("rows")
        )
        draft = warehouse.bronze(entity).stage(df)
        return DatasetLoad(entity, path, checksum, observation.get["rows"], draft)
    except Exception as error:
        return DatasetLoad(entity, path, checksum, error=error)
