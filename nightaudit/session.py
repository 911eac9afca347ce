"""Spark session setup and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These cannot be changed once the session has started.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # With over 2,000 shuffle partitions Spark otherwise reports average block sizes, which hides skewed keys from
    # adaptive query execution (AQE).
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # Capturing call sites makes every Column operation several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single refresh compiles more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Values set by the cluster or the caller take precedence over these defaults.
TUNING_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The 256 MB default allows about nine million payments for one booking in a single task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    # These thresholds apply to compressed file and shuffle sizes respectively. IDs compress well, so each allows
    # about a million keys; Spark's default would broadcast five million bookings.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # ICU takes seconds to initialize in every JVM, and the built-in case mappings are sufficient for these labels.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Rows are about 15 times larger during a sort than in Parquet.
_STORED_BYTES_PER_PARTITION = 32 * 1024 * 1024
_MAX_SHUFFLE_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("nightaudit").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in TUNING_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless the cluster or the caller has already set it.

    The estimate errs high because AQE can coalesce small partitions but cannot split window partitions.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        num_partitions = min(
            input_bytes // _STORED_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and wait for all. Return results, or raise the first error, in job order."""
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def cancellable_jobs(
    spark: SparkSession, jobs: Sequence[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Start independent Spark actions concurrently. On exit, cancel any still running and wait for them to stop."""
    tag = uuid4().hex

    def run_with_tag(job: Callable[[], T]) -> T:
        spark.sparkContext.addJobTag(tag)
        return job()

    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), job)
            for job in jobs
        ]
        try:
            yield futures
        finally:
            while wait(futures, timeout=0.2).not_done:
                spark.sparkContext.cancelJobsWithTag(tag)
