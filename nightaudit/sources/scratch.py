"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from nightaudit.session import is_local
from nightaudit.sources.storage import ManagedFolder


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """A new folder under the session's ``spark.checkpoint.dir``, removed when the application ends.

    Only a local session may leave that setting unset; it then works in the machine's temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    folder = ManagedFolder(spark, root, f"nightaudit-{purpose}")
    folder.discard_on_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This truncates the lineage and freezes non-deterministic values. Unlike an RDD checkpoint, the copy is columnar
    and has a known size, so column pruning and join strategy selection work as they would for any table.
    """
    return materialize_to_folder(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the copy through the given session and delete it when the context exits.

    A stateful stream runs in its own session with adaptive query execution (AQE) disabled. Staging a batch evaluates
    its state exactly once and lets AQE plan downstream joins from runtime statistics.
    """
    folder = create_scratch_folder(spark, "batch")
    try:
        yield materialize_to_folder(rows, folder)
    finally:
        folder.discard()


def materialize_to_folder(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    """Write the DataFrame to ``folder`` and read it back. The caller is responsible for deleting the folder."""
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)
