"""Helpers that measure a Spark action's reads, shuffles and sorts using a temporary event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in _collect_task_metrics(spark, action)
    )


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in _collect_task_metrics(spark, action)
    )


def max_shuffle_rows_per_task(spark: SparkSession, action: Callable[[], object]) -> int:
    return max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in _collect_task_metrics(spark, action)
    )


def max_sorts_per_query(spark: SparkSession, action: Callable[[], object]) -> int:
    def count_sort_nodes(plan: dict) -> int:
        return (plan["nodeName"] == "Sort") + sum(
            map(count_sort_nodes, plan["children"])
        )

    return max(
        count_sort_nodes(event["sparkPlanInfo"])
        for event in _capture_spark_events(spark, action)
        if "sparkPlanInfo" in event
    )


def _collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    task_metrics = [
        event["Task Metrics"]
        for event in _capture_spark_events(spark, action)
        if "Task Metrics" in event
    ]
    assert task_metrics
    return task_metrics


def _capture_spark_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_dir_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_dir_uri, conf
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            action()
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        return list(map(json.loads, Path(log_dir, "events").read_bytes().splitlines()))
