"""File-based Structured Streaming sources."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.nightaudit.stream.batchBytes"
_DEFAULT_BATCH_BYTES = 256 * 1024**3


def create_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    """Create a reader that caps micro-batch size, so a failure replays one batch rather than the whole backlog."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
