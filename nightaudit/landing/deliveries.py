"""Derive per-delivery load outcomes and run log events from landed files, without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.dates import format_run_id
from nightaudit.landing.files import OK, content_checksum, validate_files
from nightaudit.operators.frames import explode_labelled_rows
from nightaudit.plans.entities import ENTITIES
from nightaudit.warehouse.run_log import FAILED, LOAD_BRONZE, LOADED_MESSAGE, SUCCESS


def get_delivery_outcomes(files: DataFrame) -> DataFrame:
    """Return the load order and load status of the latest file for each delivery and dataset.

    A delivery stops at the first ``missing`` or ``failed`` dataset, and subsequent datasets are marked ``skipped``.
    """
    file_info = F.struct("arrived_at", "file_id", "record_count")
    latest_files = [
        F.max(F.when(F.col("dataset") == entity.dataset, file_info)).alias(
            entity.dataset
        )
        for entity in ENTITIES
    ]
    deliveries = validate_files(files).groupBy("delivery_id").agg(*latest_files)

    outcomes, is_aborted = {}, F.lit(False)
    for load_order, entity in enumerate(ENTITIES, start=1):
        file_id = F.col(f"{entity.dataset}.file_id")
        record_count = F.col(f"{entity.dataset}.record_count")
        status = (
            F.when(is_aborted, "skipped")
            .when(file_id.isNull(), "missing")
            .when(record_count.isNull(), FAILED)
        )
        outcomes[entity.dataset] = {
            "load_order": F.lit(load_order),
            "file_id": file_id,
            "status": status.otherwise(SUCCESS),
            "row_count": F.when(~is_aborted, record_count),
        }
        is_aborted = is_aborted | record_count.isNull()
    return deliveries.select("delivery_id", explode_labelled_rows("dataset", outcomes))


def build_load_events(files: DataFrame) -> DataFrame:
    """Build one run log event per file, timestamped with its arrival time.

    Failure messages contain the validation status and the file's content.
    """
    is_valid = F.col("verdict") == OK
    success_message = F.format_string(
        LOADED_MESSAGE, "record_count", "dataset", "file_name"
    )
    return validate_files(files).select(
        format_run_id("arrived_at").alias("run_id"),
        F.lit(LOAD_BRONZE).alias("step"),
        "dataset",
        F.col("arrived_at").alias("started_at"),
        F.col("arrived_at").alias("ended_at"),
        F.when(is_valid, SUCCESS).otherwise(FAILED).alias("status"),
        F.col("record_count").alias("row_count"),
        content_checksum().alias("checksum"),
        F.when(is_valid, success_message)
        .otherwise(F.concat_ws(": ", "verdict", "content"))
        .alias("message"),
    )
