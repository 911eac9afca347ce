"""The quarantine table, which stores the raw rows rejected by every run."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from nightaudit.functions.dates import month_start, timestamp_ntz_literal
from nightaudit.schemas import DATE, REJECTED_ROWS, build_schema, get_column_types
from nightaudit.sources.storage import Location
from nightaudit.sources.tables import AppendTable
from nightaudit.warehouse.audit_folders import REJECTS_TABLE, AuditFolders
from nightaudit.warehouse.run_log import Run

_MONTH_COLUMN = "rejected_month"
# monotonically_increasing_id keeps a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1
_MAX_PARTITIONS = 2**24
_ID_OVERFLOW_THRESHOLD = 2**62


class RejectTable:
    """An append-only table, partitioned by month of rejection.

    Lookups by run use partition pruning and then Parquet statistics, as each file a run writes holds only its run id.
    That is nearly as selective as partitioning by run, without creating thousands of small partitions.
    """

    def __init__(self, folders: AuditFolders) -> None:
        self._folders = folders
        self._id_range = Location(
            folders.spark, f"{folders.root}/_rejected_id_range.json"
        )

    def read(self) -> DataFrame:
        return self._table().read_or_empty().drop(_MONTH_COLUMN)

    def archived(self) -> DataFrame:
        return self._folders.archived(REJECTS_TABLE, REJECTED_ROWS)

    def of_run(self, run: Run) -> DataFrame:
        return self._partition_of(run).read_or_empty().filter(F.col("run_id") == run.id)

    def adopt(self, history: DataFrame) -> None:
        """Import complete reject records from another store, preserving their ids."""
        self._note_ids(None)
        self._table().append(
            history.withColumn(
                _MONTH_COLUMN, month_start(F.col("rejected_at").cast(DATE))
            )
        )

    def append(self, records: DataFrame, run: Run) -> None:
        """Append reject records with the run's id and start time, and an id unique across live and archived rows."""
        used_range = self._used_ids()
        observation = Observation()
        audit_columns = dict(
            rejected_id=_generate_ids_outside_range(*used_range),
            run_id=F.lit(run.id),
            rejected_at=timestamp_ntz_literal(run.started_at),
        )
        self._note_ids(None)
        self._partition_of(run).append(
            records.withColumns(audit_columns).observe(observation, *_id_bounds())
        )
        self._note_ids(
            [
                min(used_range[0], observation.get.get("lowest", 0)),
                max(used_range[1], observation.get.get("highest", 0)),
            ]
        )

    def _table(self) -> AppendTable:
        schema = build_schema(
            **get_column_types(REJECTED_ROWS), **{_MONTH_COLUMN: DATE}
        )
        return AppendTable(
            self._folders.spark,
            self._folders.live(REJECTS_TABLE),
            schema,
            [_MONTH_COLUMN],
        )

    def _partition_of(self, run: Run) -> AppendTable:
        # Use the partition folder directly: a partitioned write would sort by month even though there is only one.
        folder = f"{self._folders.live(REJECTS_TABLE)}/{_MONTH_COLUMN}={run.started_at.date().replace(day=1)}"
        return AppendTable(self._folders.spark, folder, REJECTED_ROWS)

    def _used_ids(self) -> Sequence[int]:
        """Return the min and max id. The cached range is invalidated during writes, so a failed write forces a scan."""
        if not self._id_range.exists() and not self._table().exists():
            return 0, 0
        return (
            self._id_range.read_json()
            or self.read().union(self.archived()).agg(*_id_bounds()).first()
        )

    def _note_ids(self, bounds: Sequence[int] | None) -> None:
        self._id_range.write_text(json.dumps(bounds))


def _id_bounds() -> list[Column]:
    return [
        F.expr("coalesce(min(rejected_id), 0) AS lowest"),
        F.expr("coalesce(max(rejected_id), 0) AS highest"),
    ]


def _generate_ids_outside_range(min_id: int, max_id: int) -> Column:
    """Generate ids outside the given range without a shuffle. They are unique but not consecutive.

    Ids are interleaved across partitions instead of reserved in blocks of 2^33, so a run consumes ids in proportion
    to its largest partition. With blocks, a few thousand runs of a million tasks would exhaust 64 bits. Ids ascend,
    unless imported history has pushed the maximum too close to overflow.
    """
    start, direction = (max_id, 1) if max_id < _ID_OVERFLOW_THRESHOLD else (min_id, -1)
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    new_id = F.try_add(
        F.lit(start),
        (position * _MAX_PARTITIONS + F.spark_partition_id() + 1) * direction,
    )
    return F.coalesce(new_id, F.raise_error("The reject table has run out of ids"))
