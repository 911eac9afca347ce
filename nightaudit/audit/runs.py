"""Reports on the run log."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.dates import MICROS_PER_SECOND, micros_between
from nightaudit.functions.numbers import rounded_ratio
from nightaudit.functions.predicates import is_true
from nightaudit.operators.ordered import OrderedGroups, skew_aware_sort
from nightaudit.operators.quantiles import exact_quantiles
from nightaudit.schemas import RATE
from nightaudit.sources.scratch import materialize
from nightaudit.warehouse.run_log import FAILED, LOAD_BRONZE, SUCCESS

SHORT_CHECKSUM_LENGTH = 12


def history(events: DataFrame) -> DataFrame:
    """Return all events with their messages, newest first."""
    projected = events.select(
        "run_id", "step", "dataset", "status", "message", "started_at"
    )
    return skew_aware_sort(projected, F.desc_nulls_last("started_at"))


def get_load_history(events: DataFrame) -> DataFrame:
    """Return bronze load events with their row counts and checksum prefixes, newest first."""
    prefix = F.substring("checksum", 1, SHORT_CHECKSUM_LENGTH).alias("checksum_prefix")
    loads = events.filter(F.col("step") == LOAD_BRONZE)
    projected = loads.select(
        "run_id",
        "step",
        "dataset",
        "status",
        "row_count",
        prefix,
        "started_at",
        "ended_at",
    )
    return skew_aware_sort(projected, F.desc_nulls_last("started_at"))


def summarize_step_health(events: DataFrame) -> DataFrame:
    """Compute the failure rate, last success time and duration percentiles of successes per step and dataset.

    Duplicate events count once. Null and negative durations are excluded.
    """
    keys = ["step", "dataset"]
    succeeded = F.col("status") == SUCCESS
    elapsed = micros_between("started_at", "ended_at")
    # Materialize so that full event rows, including messages, are deduplicated once rather than for each metric.
    outcomes = materialize(
        events.distinct().select(
            *keys,
            (F.col("status") == FAILED).alias("failed"),
            F.when(succeeded, F.col("started_at")).alias("succeeded_at"),
            F.when(succeeded & (elapsed >= 0), elapsed).alias("micros"),
        )
    )
    counts = outcomes.groupBy(*keys).agg(
        F.count("*").alias("events"),
        F.count_if("failed").alias("failures"),
        rounded_ratio(F.count_if("failed"), F.count("*"), RATE).alias("failure_rate"),
        F.max("succeeded_at").alias("last_success_at"),
    )
    quantiles = {"median_micros": Fraction(1, 2), "p95_micros": Fraction(95, 100)}
    durations = exact_quantiles(
        outcomes, keys, "micros", quantiles, bucket_width=MICROS_PER_SECOND
    )
    return counts.join(durations.drop("group_size"), keys, "left")


def compare_consecutive_loads(events: DataFrame) -> DataFrame:
    """Compare each successful load with the dataset's previous one: row count delta and time of last checksum change.

    This surfaces a source that resends the same file or suddenly sends half as many rows; neither fails the load.
    """
    order_cols = ["started_at", "run_id", "checksum", "row_count"]
    successful_loads = events.filter(
        (F.col("step") == LOAD_BRONZE) & (F.col("status") == SUCCESS)
    )
    loads = OrderedGroups.of(
        successful_loads.select("dataset", *order_cols).dropna().distinct(),
        ["dataset"],
        order_cols,
    )

    unchanged = F.col("checksum") == F.col("previous.checksum")
    changed_at = F.when(~is_true(unchanged), F.col("started_at"))
    lagged = loads.with_previous(
        "previous", F.struct("checksum", "row_count")
    ).with_previous("changed_at", changed_at)
    return lagged.rows().select(
        "dataset",
        *order_cols,
        (F.col("row_count") - F.col("previous.row_count")).alias("row_change"),
        unchanged.alias("unchanged"),
        F.coalesce(changed_at, "changed_at").alias("same_since"),
    )
