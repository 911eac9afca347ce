"""Shared streaming job infrastructure: checkpoints stored in the warehouse, and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nightaudit.session import session_settings
from nightaudit.sources.tables import AppendTable
from nightaudit.warehouse import Warehouse, catalog

# Keep state on disk in RocksDB with changelog checkpointing. Row count tracking is off because it adds a read per write.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Every state store partition writes files in every micro-batch, however few rows it has.
_SMALL_STATE_PARTITIONS = 8
_START_LOCK = Lock()


class StateSize(Enum):
    """The size of a query's state: stateless, one row per time window, or one row per message or booking."""

    NONE = auto()
    SMALL = auto()
    LARGE = auto()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes to one warehouse table. On restart it resumes from its checkpoint."""

    warehouse: Warehouse
    target: catalog.CatalogEntry
    writer: DataStreamWriter
    state: StateSize = StateSize.NONE

    @property
    def checkpoint(self) -> str:
        return f"{self.warehouse.root}/checkpoints/{self.target.folder}"

    def read(self) -> DataFrame:
        """Read the current target table, which is empty before the first micro-batch."""
        return self.warehouse.table(self.target).read_or_empty()

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        spark = self.warehouse.spark
        writer = self.writer.option("checkpointLocation", self.checkpoint)
        # A streaming query copies the session configuration when it starts.
        with _START_LOCK, session_settings(
            spark, _get_state_settings(self.state, spark)
        ):
            return writer.trigger(**trigger or {"processingTime": "0 seconds"}).start()

    def drain(self) -> None:
        """Process all currently available data, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def create_append_job(
    warehouse: Warehouse,
    target: catalog.CatalogEntry[AppendTable],
    df: DataFrame,
    state: StateSize = StateSize.NONE,
) -> StreamJob:
    """Create a job that appends a stream to a table. Spark's file sink commits each micro-batch exactly once."""
    table = warehouse.table(target)
    writer = (
        df.to(table.schema).writeStream.format("parquet").option("path", table.path)
    )
    return StreamJob(warehouse, target, writer, state)


def create_update_writer(
    updates_df: DataFrame, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch's updated rows to ``write_batch``, which must be idempotent."""
    return updates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )


def _get_state_settings(state: StateSize, spark: SparkSession) -> dict[str, str]:
    if state is StateSize.LARGE:
        return {
            name: value
            for name, value in _LARGE_STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
    if (
        state is StateSize.SMALL
        and int(spark.conf.get("spark.sql.shuffle.partitions"))
        > _SMALL_STATE_PARTITIONS
    ):
        return {"spark.sql.shuffle.partitions": str(_SMALL_STATE_PARTITIONS)}
    return {}
