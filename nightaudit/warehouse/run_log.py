"""Run ids and the append-only log of run events."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from nightaudit.functions.text import truncate_text
from nightaudit.operators.frames import literal_frame
from nightaudit.schemas import RUN_LOG
from nightaudit.sources.storage import Location
from nightaudit.sources.tables import AppendTable
from nightaudit.warehouse.audit_folders import RUN_LOG_TABLE, AuditFolders

# Log consumers depend on these statuses, the message length limit and the text formats.
SUCCESS = "success"
FAILED = "failed"
MAX_MESSAGE_LENGTH = 1_000
LOADED_MESSAGE = "Loaded %d rows into bronze.%s from %s"
RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"

# The refresh steps, and the dataset label used for each step-level event.
LOAD_BRONZE = "load_bronze"
BUILD_SILVER = "build_silver"
BUILD_GOLD = "build_gold"
APPLY_BATCH = "incremental_refresh"
STEP_DATASET_LABELS = {
    LOAD_BRONZE: "all_bronze_tables",
    BUILD_SILVER: "silver_layer",
    BUILD_GOLD: "gold_layer",
    APPLY_BATCH: "silver_and_gold_layers",
}


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """One invocation of one or more steps. Its id is its UTC start time, to the second."""

    started_at: datetime

    @property
    def id(self) -> str:
        return self.started_at.strftime(RUN_ID_FORMAT)


@dataclass
class StepRecord:
    """A step in progress. ``message`` is logged in the step-level event if the step succeeds."""

    log: RunLog
    run: Run
    step: str
    started_at: datetime = field(default_factory=utc_now)
    message: str = ""

    def note(
        self,
        dataset: str,
        status: str,
        message: str,
        row_count: int | None = None,
        checksum: str | None = None,
    ) -> None:
        """Write an event to the run log immediately."""
        event = (
            self.run.id,
            self.step,
            dataset,
            self.started_at,
            utc_now(),
            status,
            row_count,
            checksum,
            message,
        )
        self.log.append(literal_frame(self.log.spark, [event], RUN_LOG))


class RunLog:
    """The event log of all unarchived runs. Existing events are never modified."""

    def __init__(self, folders: AuditFolders) -> None:
        self.spark, self._folders = folders.spark, folders

    def read(self) -> DataFrame:
        return self._table().read_or_empty()

    def archived(self) -> DataFrame:
        return self._folders.archived(RUN_LOG_TABLE, RUN_LOG)

    def adopt(self, history: DataFrame) -> None:
        """Import events from another log without modifying them."""
        self._table().append(history)

    def append(self, events: DataFrame) -> None:
        """Append new events, truncating their messages to ``MAX_MESSAGE_LENGTH``."""
        self._table().append(
            events.withColumn("message", truncate_text("message", MAX_MESSAGE_LENGTH))
        )

    def start_run(self, now: datetime | None = None) -> Run:
        """Start a run with an id unique to this log, advancing to the next unclaimed second on a collision."""
        run = Run(now or utc_now())
        while not Location(
            self.spark, f"{self._folders.root}/_run_ids/{run.id}"
        ).claim():
            run = Run(run.started_at + timedelta(seconds=1))
        return run

    @contextmanager
    def step(self, run: Run, step: str) -> Iterator[StepRecord]:
        """Log the outcome of the ``with`` block as a step-level event. Exceptions are logged and re-raised."""
        record = StepRecord(self, run, step)
        try:
            yield record
        except BaseException as error:
            record.note(
                STEP_DATASET_LABELS[step], FAILED, str(error) or type(error).__name__
            )
            raise
        record.note(STEP_DATASET_LABELS[step], SUCCESS, record.message)

    def _table(self) -> AppendTable:
        return AppendTable(self.spark, self._folders.live(RUN_LOG_TABLE), RUN_LOG)
