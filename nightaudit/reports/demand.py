"""Booking pace and cancellation reports by lead time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.numbers import bucketize, coalesce_zero, rounded_ratio, sum_if
from nightaudit.operators.frames import explode_labelled_rows
from nightaudit.plans import gold
from nightaudit.schemas import RATE

PACE_DAYS = (90, 60, 30, 14, 7, 0)
# Maps each lead time bucket to its inclusive upper bound in days.
LEAD_TIME_BANDS = {"negative": -1, "0-7": 7, "8-30": 30, "31-90": 90}


def compute_booking_pace(
    bookings: DataFrame, checkpoints: Sequence[int] = PACE_DAYS
) -> DataFrame:
    """Compute cumulative confirmed bookings and revenue per hotel and month at each checkpoint (days before arrival)."""
    metrics_by_checkpoint = {
        days: {
            "bookings_held": F.count_if(gold.lead_days() >= days),
            "revenue_held": coalesce_zero(
                sum_if(gold.lead_days() >= days, "total_amount")
            ),
        }
        for days in checkpoints
    }
    dated_bookings = bookings.filter(gold.is_confirmed() & F.isnotnull("booking_date"))
    by_hotel_month = dated_bookings.groupBy("hotel_id", gold.checkin_month())
    pace = by_hotel_month.agg(
        F.count("*").alias("bookings"),
        explode_labelled_rows("days_before", metrics_by_checkpoint),
    )
    return pace.withColumn(
        "share_held", rounded_ratio("bookings_held", "bookings", RATE)
    ).drop("bookings")


def summarize_cancellations_by_lead_time(bookings: DataFrame) -> DataFrame:
    """Aggregate bookings, cancellations and cancelled amount by channel, segment and lead time bucket."""
    lead_band = F.coalesce(
        bucketize(gold.lead_days(), LEAD_TIME_BANDS, beyond="91+"), F.lit("unknown")
    )
    totals = bookings.groupBy(
        "booking_channel", "market_segment", lead_band.alias("lead_band")
    ).agg(
        F.count("*").alias("total_bookings"),
        F.count_if(gold.is_cancelled()).alias("cancelled_bookings"),
        coalesce_zero(sum_if(gold.is_cancelled(), "total_amount")).alias(
            "cancelled_amount"
        ),
    )
    return totals.withColumn("cancellation_rate", gold.cancellation_rate())
