"""Occupancy and revenue reports based on room-nights sold and available."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from nightaudit.functions.dates import month_start
from nightaudit.functions.numbers import integer_divide, rounded_ratio
from nightaudit.operators.frames import union_by_name
from nightaudit.plans import gold
from nightaudit.schemas import MONEY, RATE

_CENT = Decimal("0.01")


def explode_stay_nights(bookings: DataFrame) -> DataFrame:
    """Explode each confirmed booking into one row per night, adding ``stay_date`` and the ``earned`` amount.

    The total is allocated evenly in whole cents, with the remainder on the last night to avoid rounding loss.
    """
    nights = F.col("nights")
    total_amount = F.col("total_amount")
    nightly_amount = (integer_divide(total_amount * 100, nights) * F.lit(_CENT)).cast(
        MONEY
    )
    allocation_cols = {
        "_even": nightly_amount,
        "_last": (total_amount - nightly_amount * (nights - 1)).cast(MONEY),
    }
    stays = bookings.filter(gold.is_confirmed()).withColumns(allocation_cols)
    exploded = stays.select(
        "*", F.posexplode(F.array_repeat("_even", "nights")).alias("_night", "earned")
    )
    return exploded.select(
        *bookings.columns,
        F.date_add("checkin_date", "_night").alias("stay_date"),
        F.expr("if(_night = nights - 1, _last, earned) AS earned"),
    )


def compute_nightly_revenue(bookings: DataFrame) -> DataFrame:
    """Compute rooms sold, revenue and rate per room-night for each hotel and date."""
    return _aggregate_room_sales(
        explode_stay_nights(bookings).groupBy("hotel_id", "stay_date")
    )


def compute_room_night_kpis(bookings: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute industry-standard monthly ADR, occupancy and RevPAR, attributing each room-night to its own month.

    ADR is revenue per room sold; occupancy and RevPAR are rooms sold and revenue per available room. As on the
    dashboard, inventory is not deduplicated by hotel and date. ``reported_occupancy`` is self-reported by the hotels
    and may differ from the bookings. Both occupancy rates and RevPAR are null for months without inventory.
    """
    room_sales = _aggregate_room_sales(
        explode_stay_nights(bookings).groupBy(month_start("stay_date").alias("month"))
    )
    room_supply = gold.monthly_occupancy(inventory).withColumnRenamed(
        "occupancy_rate", "reported_occupancy"
    )
    return room_sales.join(room_supply, "month", "left").select(
        *room_sales.columns,
        "available_rooms",
        rounded_ratio("rooms_sold", "available_rooms", DecimalType(18, 4)).alias(
            "occupancy_rate"
        ),
        rounded_ratio("room_revenue", "available_rooms", MONEY).alias("nightly_revpar"),
        "reported_occupancy",
    )


def compute_overbooking(bookings: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare rooms booked with the maximum reported capacity for each hotel and date that has inventory."""
    capacity = inventory.selectExpr("hotel_id", "date AS stay_date", "available_rooms")
    demand = explode_stay_nights(bookings).selectExpr(
        "hotel_id", "stay_date", "true AS booked"
    )
    by_hotel_date = union_by_name([capacity, demand]).groupBy("hotel_id", "stay_date")
    daily_totals = by_hotel_date.agg(
        F.max("available_rooms").alias("available_rooms"),
        F.count("booked").alias("rooms_booked"),
    )
    reported_days = daily_totals.filter("available_rooms IS NOT NULL")
    return reported_days.withColumn(
        "overbooked_by", F.expr("greatest(rooms_booked - available_rooms, 0)")
    )


def compute_rolling_weekly_occupancy(inventory: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-calendar-day occupancy for each hotel and reported date."""
    daily_totals = inventory.groupBy("hotel_id", "date").agg(*gold.room_totals())
    window_7d = (
        Window.partitionBy("hotel_id")
        .orderBy("day_no")
        .rangeBetween(-6, Window.currentRow)
    )
    return daily_totals.withColumn("day_no", F.unix_date("date")).select(
        "hotel_id",
        "date",
        gold.occupancy_rate().alias("occupancy_rate"),
        rounded_ratio(
            F.sum("occupied_rooms").over(window_7d),
            F.sum("available_rooms").over(window_7d),
            RATE,
        ).alias("occupancy_7d"),
        F.count("*").over(window_7d).cast("int").alias("days_reported"),
    )


def _aggregate_room_sales(grouped_nights: GroupedData) -> DataFrame:
    room_sales = grouped_nights.agg(
        F.count("*").alias("rooms_sold"), F.sum("earned").alias("room_revenue")
    )
    return room_sales.withColumn(
        "nightly_rate", rounded_ratio("room_revenue", "rooms_sold", MONEY)
    )
