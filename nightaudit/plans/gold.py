"""Gold layer: monthly revenue, monthly occupancy and the dashboard that joins them.

All metrics follow three conventions. A stay's full amount is attributed to its check-in month. ADR is revenue per
confirmed booking, not per room-night. RevPAR is the product of the rounded ADR and the rounded occupancy rate, so it
can be recomputed from the values shown in the row.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.dates import month_start
from nightaudit.functions.numbers import rounded_ratio, sum_if
from nightaudit.plans.entities import CANCELLED, CONFIRMED
from nightaudit.schemas import DASHBOARD, MONEY, MONEY_SUM, RATE

BOOKING_TOTALS = (
    "confirmed_bookings",
    "cancelled_bookings",
    "total_bookings",
    "total_revenue",
)
TREND_METRICS = ("total_bookings", "total_revenue", "adr")


@cache
def is_confirmed() -> Column:
    return F.col("booking_status") == CONFIRMED


@cache
def is_cancelled() -> Column:
    return F.col("booking_status") == CANCELLED


@cache
def checkin_month() -> Column:
    return month_start("checkin_date").alias("month")


@cache
def lead_days() -> Column:
    """Return the booking lead time in days: negative if booked after check-in, null if the booking date is missing."""
    return F.datediff("checkin_date", "booking_date")


@cache
def booking_totals() -> tuple[Column, ...]:
    """Return count and confirmed revenue aggregates for clean bookings. Revenue is null if none are confirmed."""
    return (
        F.count_if(is_confirmed()).alias("confirmed_bookings"),
        F.count_if(is_cancelled()).alias("cancelled_bookings"),
        F.count("*").alias("total_bookings"),
        sum_if(is_confirmed(), "total_amount").alias("total_revenue"),
    )


@cache
def room_totals() -> tuple[Column, ...]:
    """Return room aggregates for clean inventory. Duplicate rows for the same hotel and date are all counted."""
    return F.sum("occupied_rooms").alias("occupied_rooms"), F.sum(
        "available_rooms"
    ).alias("available_rooms")


@cache
def adr() -> Column:
    return rounded_ratio("total_revenue", "confirmed_bookings", MONEY)


@cache
def cancellation_rate() -> Column:
    return rounded_ratio("cancelled_bookings", "total_bookings", RATE)


@cache
def occupancy_rate() -> Column:
    return rounded_ratio("occupied_rooms", "available_rooms", RATE)


def monthly_revenue(bookings: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate booking counts, confirmed revenue and ADR by ``group_cols`` and check-in month."""
    return (
        bookings.groupBy(*group_cols, checkin_month())
        .agg(*booking_totals())
        .withColumn("adr", adr())
    )


def monthly_occupancy(inventory: DataFrame, *group_cols: str) -> DataFrame:
    """Sum occupied and available rooms by ``group_cols`` and month, and add their ratio as the occupancy rate."""
    totals_df = inventory.groupBy(*group_cols, month_start("date").alias("month")).agg(
        *room_totals()
    )
    return totals_df.withColumn("occupancy_rate", occupancy_rate())


def dashboard(revenue: DataFrame, occupancy: DataFrame, *group_cols: str) -> DataFrame:
    """Left join monthly ``revenue`` to ``occupancy``. Occupancy rate and RevPAR are null for months without inventory."""
    revpar = (F.col("adr") * F.col("occupancy_rate")).cast(MONEY)
    joined_df = revenue.join(occupancy, [*group_cols, "month"], "left")
    metrics_df = joined_df.withColumns(
        {"cancellation_rate": cancellation_rate(), "revpar": revpar}
    )
    return metrics_df.selectExpr(*group_cols, *DASHBOARD.names)


def build_trend_series(monthly_df: DataFrame) -> DataFrame:
    """Unpivot the trend metrics of the dashboard or revenue table into ``month``, ``metric`` and ``value``."""
    metric_cols = [
        F.col(metric).cast(MONEY_SUM).alias(metric) for metric in TREND_METRICS
    ]
    return monthly_df.unpivot("month", metric_cols, "metric", "value").orderBy(
        "metric", "month"
    )
