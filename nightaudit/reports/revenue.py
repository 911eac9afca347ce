"""The gold figures by hotel, city and line of business."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.dates import month_label
from nightaudit.functions.numbers import coalesce_zero, rounded_ratio, sum_if
from nightaudit.operators.frames import union_by_name
from nightaudit.operators.joins import lookup_join
from nightaudit.plans import gold
from nightaudit.schemas import DASHBOARD, MONEY_SUM, RATE

SUBTOTAL_LABEL = "ALL"


def build_hotel_dashboard(
    bookings: DataFrame, inventory: DataFrame, hotels: DataFrame
) -> DataFrame:
    """The monthly dashboard of each hotel, with its name and city."""
    revenue = gold.monthly_revenue(bookings, "hotel_id")
    occupancy = gold.monthly_occupancy(inventory, "hotel_id")
    named = lookup_join(
        gold.dashboard(revenue, occupancy, "hotel_id"), hotels, "hotel_id"
    )
    return named.select("hotel_id", "hotel_name", "city", *DASHBOARD.names)


def cube(bookings: DataFrame) -> DataFrame:
    """Bookings, cancellations, revenue and ADR by month, city, channel and segment, with every subtotal.

    Bookings are reduced to the finest cells first, so the sixteen groupings multiply cells and not bookings.
    """
    labels = ["city", "booking_channel", "market_segment"]
    dimensions = ["checkin_month", *labels]
    cells = bookings.groupBy(gold.checkin_month(), *labels).agg(*gold.booking_totals())
    cubed = cells.withColumn("checkin_month", month_label("month")).cube(*dimensions)
    return cubed.agg(*(F.sum(name).alias(name) for name in gold.BOOKING_TOTALS)).select(
        *(F.coalesce(name, F.lit(SUBTOTAL_LABEL)).alias(name) for name in dimensions),
        "total_bookings",
        "cancelled_bookings",
        gold.cancellation_rate().alias("cancellation_rate"),
        F.col("total_revenue").cast(MONEY_SUM),
        gold.adr().alias("adr"),
    )


def rank_top_hotels(
    bookings: DataFrame, hotels: DataFrame, count: int = 5
) -> DataFrame:
    """The hotels with the most confirmed revenue in each city and month, with their share of the city's revenue."""
    market = ["city", "month"]
    earnings = bookings.filter(gold.is_confirmed()).groupBy(
        "hotel_id", gold.checkin_month()
    )
    revenue = earnings.agg(F.sum("total_amount").alias("total_revenue"))
    located = lookup_join(
        revenue, hotels.select("hotel_id", "city"), "hotel_id", how="inner"
    )
    # A window that only ranks is cut to the leaders before its shuffle; a sum over it would gather a whole city.
    rank = F.row_number().over(
        Window.partitionBy(*market).orderBy(F.desc("total_revenue"), "hotel_id")
    )
    leaders = located.withColumn("revenue_rank", rank).filter(
        F.col("revenue_rank") <= count
    )
    markets = located.groupBy(*market).agg(F.sum("total_revenue").alias("city_revenue"))
    share = rounded_ratio("total_revenue", "city_revenue", RATE).alias("city_share")
    return leaders.join(markets, market).select(
        *market, "revenue_rank", "hotel_id", "total_revenue", share
    )


def compute_revenue_growth(
    bookings: DataFrame, hotels: DataFrame, window: tuple[date, date]
) -> DataFrame:
    """Every hotel's confirmed revenue for every month of the window, with a running total and monthly growth."""
    months = F.sequence(
        F.lit(window[0].replace(day=1)), F.lit(window[1]), F.expr("INTERVAL 1 MONTH")
    )
    calendar = hotels.select("hotel_id", F.explode(months).alias("month"))
    stays = bookings.select(
        "hotel_id", gold.checkin_month(), "booking_status", "total_amount"
    )
    earned = coalesce_zero(sum_if(gold.is_confirmed(), "total_amount")).alias("revenue")
    series = union_by_name([calendar, stays]).groupBy("hotel_id", "month").agg(earned)

    by_month = Window.partitionBy("hotel_id").orderBy("month")
    previous = F.lag("revenue").over(by_month)
    return series.withColumns(
        {
            "revenue_to_date": F.sum("revenue").over(by_month).cast(MONEY_SUM),
            "growth_rate": F.try_divide(
                (F.col("revenue") - previous).cast("double"), previous.cast("double")
            ),
        }
    )
