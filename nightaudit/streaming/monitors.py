"""Streaming jobs that maintain small running aggregates: city occupancy, feed lateness and failure incidents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.dates import micros_between, timestamp_ntz_literal, week_start
from nightaudit.operators.frames import union_by_name
from nightaudit.operators.joins import lookup_join
from nightaudit.plans import gold, silver
from nightaudit.plans.entities import ROOM_INVENTORY
from nightaudit.sources.scratch import staged
from nightaudit.streaming.job import StateSize, StreamJob, create_update_writer
from nightaudit.warehouse import Warehouse, catalog
from nightaudit.warehouse.run_log import FAILED


def city_occupancy(warehouse: Warehouse, raw_inventory: DataFrame) -> StreamJob:
    """Maintain weekly occupancy per city. The stored totals, one row per city and week, are the only state.

    A replayed micro-batch would be double-counted, so each table version records the last batch id it includes.
    """
    table = warehouse.table(catalog.CITY_OCCUPANCY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.follows() == batch_id:
            return
        hotel_totals = batch_df.groupBy(
            "hotel_id", week_start("date").alias("week_start")
        ).agg(*gold.room_totals())
        with_city = lookup_join(
            hotel_totals,
            warehouse.hotels.select("hotel_id", "city"),
            "hotel_id",
            how="inner",
        )
        city_totals = (
            union_by_name([with_city, table.read_or_empty()])
            .groupBy("city", "week_start")
            .agg(*gold.room_totals())
        )
        table.replace(
            city_totals.withColumn("occupancy_rate", gold.occupancy_rate()),
            follows=batch_id,
        )

    valid_df = silver.clean_table(ROOM_INVENTORY, raw_inventory, None, warehouse.rules)
    return StreamJob(
        warehouse,
        catalog.CITY_OCCUPANCY,
        valid_df.writeStream.foreachBatch(process_batch),
    )


def feed_lateness(
    warehouse: Warehouse, feed: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> StreamJob:
    """Maintain the delivery count, late count and maximum delay per ``sent_at`` hour, with one state row per hour."""
    table = warehouse.table(catalog.FEED_LATENESS)
    delay_micros = micros_between("sent_at", "received_at")
    hourly_df = feed.groupBy(F.window("sent_at", "1 hour")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(delay_micros > late_after // timedelta(microseconds=1)).alias(
            "late_deliveries"
        ),
        F.max(delay_micros).alias("max_delay_micros"),
    )
    writer = create_update_writer(
        hourly_df.withColumn("hour_start", F.col("window.start")), table.merge
    )
    return StreamJob(warehouse, catalog.FEED_LATENESS, writer, StateSize.SMALL)


def failure_incidents(
    warehouse: Warehouse, events: DataFrame, gap_minutes: int = 10
) -> StreamJob:
    """Sessionize failures into incidents per step and dataset, splitting on gaps longer than ``gap_minutes``.

    A session window would send all failures of a step to one task. Instead, each micro-batch is pre-aggregated into
    tumbling windows as long as the gap. Failures in one window always share an incident, so merging adjacent windows
    and stored incidents gives exact results. The table is the only state. A micro-batch sorts only the incidents
    within its own time range, and rewrites only those it affects.
    """
    table = warehouse.table(catalog.INCIDENTS)
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.follows() == batch_id:
            return
        windowed_df = batch_df.groupBy(
            "step", "dataset", F.window("started_at", f"{gap_minutes} minutes")
        ).agg(
            F.min("started_at").alias("first_failed_at"),
            F.max("started_at").alias("last_failed_at"),
            F.count("*").alias("failures"),
        )
        with staged(warehouse.spark, windowed_df.drop("window")) as new_intervals:
            batch_start, batch_end = new_intervals.agg(
                F.min("first_failed_at"), F.max("last_failed_at")
            ).first()
            if batch_start:
                candidates_df = table.read_or_empty().filter(
                    F.col("last_failed_at") >= timestamp_ntz_literal(batch_start) - gap
                )
                in_range_df = candidates_df.filter(
                    F.col("first_failed_at") <= timestamp_ntz_literal(batch_end) + gap
                )
                table.merge(
                    _merge_incidents(in_range_df, new_intervals, gap),
                    deleted=~F.col("opens"),
                    follows=batch_id,
                )

    writer = events.filter(F.col("status") == FAILED).writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(warehouse, catalog.INCIDENTS, writer)


def _merge_incidents(
    existing_df: DataFrame, new_intervals: DataFrame, gap: Column
) -> DataFrame:
    """Return new or extended incidents, plus the existing incidents merged into them, which have ``opens`` false."""
    time_order = Window.partitionBy("step", "dataset").orderBy(
        "first_failed_at", "is_new"
    )
    previous_end = F.max("last_failed_at").over(
        time_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = union_by_name(
        [
            existing_df.withColumn("is_new", F.lit(False)),
            new_intervals.withColumn("is_new", F.lit(True)),
        ]
    )
    flagged_df = intervals.withColumn(
        "opens", F.coalesce(F.col("first_failed_at") > previous_end + gap, F.lit(True))
    )
    sessionized_df = flagged_df.withColumn(
        "incident", F.count_if("opens").over(time_order)
    )
    incident_window = Window.partitionBy("step", "dataset", "incident")
    aggregates = {
        "last_failed_at": F.max("last_failed_at").over(incident_window),
        "failures": F.sum("failures").over(incident_window),
        "is_touched": F.bool_or("is_new").over(incident_window),
    }
    return sessionized_df.withColumns(aggregates).filter(
        "is_touched AND (opens OR NOT is_new)"
    )
