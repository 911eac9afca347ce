"""Nightly price reports: list rate comparisons, quantiles and outliers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.numbers import rounded_ratio
from nightaudit.operators.joins import lookup_join
from nightaudit.operators.quantiles import exact_quantiles
from nightaudit.plans import gold
from nightaudit.schemas import MONEY

PRICE_COLUMN = "room_price_per_night"
PRODUCT_KEYS = ("hotel_id", "room_type")
# Prices are ranked in buckets of this width, so no task handles over 100,000 distinct prices even for the largest hotel.
_PRICE_BAND_WIDTH = 1_000


def get_list_rates(room_types: DataFrame) -> DataFrame:
    """Return one ``base_rate`` per hotel and room type, taking the maximum if the type is listed under multiple IDs."""
    return room_types.groupBy(*PRODUCT_KEYS).agg(F.max("base_rate").alias("base_rate"))


def compute_median_prices(bookings: DataFrame) -> DataFrame:
    """Compute the median price per hotel and room type as ``usual_price``."""
    return exact_quantiles(
        bookings,
        PRODUCT_KEYS,
        PRICE_COLUMN,
        {"usual_price": Fraction(1, 2)},
        _PRICE_BAND_WIDTH,
    ).drop("group_size")


def compare_to_list_rates(bookings: DataFrame, room_types: DataFrame) -> DataFrame:
    """Compare the achieved rate per room-night with the list rate for each hotel and room type."""
    bookings_with_rates = lookup_join(
        bookings.filter(gold.is_confirmed()), get_list_rates(room_types), *PRODUCT_KEYS
    )
    rate_summary = bookings_with_rates.groupBy(*PRODUCT_KEYS).agg(
        F.count("*").alias("bookings"),
        F.sum("nights").alias("room_nights"),
        rounded_ratio(
            F.sum(F.col(PRICE_COLUMN) * F.col("nights")), F.sum("nights"), MONEY
        ).alias("achieved_rate"),
        F.max("base_rate").alias("base_rate"),
        F.sum((F.col(PRICE_COLUMN) < F.col("base_rate")).cast("int")).alias(
            "below_base"
        ),
    )
    return rate_summary.withColumn(
        "rate_gap", (F.col("achieved_rate") - F.col("base_rate")).cast(MONEY)
    )


def find_price_outliers(
    bookings: DataFrame, iqr_multiplier: int = 3, min_bookings: int = 8
) -> DataFrame:
    """Find bookings priced more than ``iqr_multiplier`` IQRs outside the quartiles for their hotel and room type."""
    probabilities = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    quartiles = exact_quantiles(
        bookings, PRODUCT_KEYS, PRICE_COLUMN, probabilities, _PRICE_BAND_WIDTH
    ).filter(f"group_size >= {min_bookings}")
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    margin = (q3 - q1) * iqr_multiplier
    bookings_with_quartiles = lookup_join(
        bookings, quartiles, *PRODUCT_KEYS, how="inner"
    )
    outliers = bookings_with_quartiles.filter(
        ~F.col(PRICE_COLUMN).between(q1 - margin, q3 + margin)
    )
    return outliers.select("booking_id", *PRODUCT_KEYS, PRICE_COLUMN, *probabilities)


def estimate_price_percentiles(bookings: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile prices of confirmed bookings per city and room type.

    Uses mergeable sketches. Each estimate is an observed price with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = F.percentile_approx(PRICE_COLUMN, [0.5, 0.9, 0.99], accuracy).alias(
        "prices"
    )
    by_city_room_type = bookings.filter(gold.is_confirmed()).groupBy(
        "city", "room_type"
    )
    return by_city_room_type.agg(
        F.count("*").alias("bookings"), percentiles
    ).selectExpr(
        "city",
        "room_type",
        "bookings",
        "prices[0] AS p50",
        "prices[1] AS p90",
        "prices[2] AS p99",
    )
