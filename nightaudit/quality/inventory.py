"""Repeats and holes in the hotels' daily room counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.dates import month_start
from nightaudit.functions.numbers import rounded_ratio
from nightaudit.plans.gold import room_totals
from nightaudit.schemas import RATE


def measure_duplicate_impact(inventory: DataFrame) -> DataFrame:
    """Each month's occupancy rate as reported, and with only the fullest report of each hotel's day."""
    # Both counts in one number that orders by occupied and then available rooms, which keeps the aggregate hash-based.
    report = F.expr("shiftleft(bigint(occupied_rooms), 32) + available_rooms")
    days = inventory.groupBy("hotel_id", "date").agg(
        *room_totals(),
        F.count("*").alias("reports"),
        F.max(report).alias("fullest"),
        (F.max(report) != F.min(report)).alias("conflicting"),
    )
    fullest_occupied = F.shiftright("fullest", 32)
    fullest_available = F.col("fullest").bitwiseAND(2**32 - 1)
    return days.groupBy(month_start("date").alias("month")).agg(
        F.sum("reports").alias("inventory_rows"),
        F.count("*").alias("hotel_days"),
        F.count_if("conflicting").alias("conflicting_days"),
        rounded_ratio(F.sum("occupied_rooms"), F.sum("available_rooms"), RATE).alias(
            "reported_rate"
        ),
        rounded_ratio(F.sum(fullest_occupied), F.sum(fullest_available), RATE).alias(
            "deduplicated_rate"
        ),
    )


def find_date_gaps(
    inventory: DataFrame, hotels: DataFrame, window: tuple[date, date]
) -> DataFrame:
    """Each hotel's unbroken stretches of days in the window that have no clean inventory row.

    Gaps are read off between consecutive reported days, so no calendar is built for each hotel. A marker just past
    the window closes the last gap, also for a hotel that never reported.
    """
    before = window[0] - timedelta(days=1)
    after = window[1] + timedelta(days=1)
    days = (
        inventory.select("hotel_id", "date")
        .union(hotels.select("hotel_id", F.lit(after)))
        .distinct()
    )
    previous = F.coalesce(
        F.lag("date").over(Window.partitionBy("hotel_id").orderBy("date")),
        F.lit(before),
    )
    return days.select(
        "hotel_id",
        F.date_add(previous, 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", previous) - 1).alias("gap_days"),
    ).filter("gap_days > 0")
