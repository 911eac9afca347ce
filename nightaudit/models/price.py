"""Predict the nightly price of a booking."""

from __future__ import annotations

from dataclasses import dataclass
from statistics import fmean

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.numbers import clamp
from nightaudit.functions.text import map_lookup
from nightaudit.models.linear import (
    BUSINESS_MIX_COLUMNS,
    LEAD_WEEKS_RANGE,
    booking_features,
    fit_linear_predictor,
    one_hot_encode,
    with_lead_weeks,
)
from nightaudit.operators.joins import lookup_join
from nightaudit.reports.prices import (
    PRICE_COLUMN,
    PRODUCT_KEYS,
    get_list_rates,
    compute_median_prices,
)
from nightaudit.rules import Bounds
from nightaudit.sources.scratch import materialize


@dataclass(frozen=True)
class PriceModel:
    """Log-linear price model: a product baseline (its log median price) plus the effect of the booking's features.

    A product is a room type in a hotel. The features are channel, segment, lead time, day of week and a time trend.
    """

    levels: DataFrame
    type_levels: dict[str, float]
    circumstances: Column
    lead_weeks: Bounds

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        lead_weeks: Bounds = LEAD_WEEKS_RANGE,
        max_residual: float = 0.5,
    ) -> PriceModel:
        """Fit the model on cleaned bookings. If the input is empty, every prediction is null.

        Residuals from the product's median are clamped to +/- ``max_residual``, in natural log units, to limit the
        influence of outliers. Pass infinity for plain least squares.
        """
        levels = materialize(
            compute_median_prices(history).select(
                *PRODUCT_KEYS, F.log("usual_price").alias("level")
            )
        )
        # Safe to collect: there is only one row per room type allowed by the rules.
        type_levels = dict(levels.groupBy("room_type").avg("level").collect())
        if not type_levels:
            return cls(levels, type_levels, F.lit(None), lead_weeks)

        residual = clamp(
            F.log(PRICE_COLUMN) - F.col("level"), -max_residual, max_residual
        )
        enriched = with_lead_weeks(
            lookup_join(history, levels, *PRODUCT_KEYS), lead_weeks
        )
        grouped = enriched.groupBy(*BUSINESS_MIX_COLUMNS, "lead_weeks", "checkin_date")
        aggregates = grouped.agg(
            F.avg(residual).alias("label"), F.count("*").alias("weight")
        )
        weekday_features = one_hot_encode(F.weekday("checkin_date"), range(1, 7))
        features = [*booking_features(), *weekday_features, F.unix_date("checkin_date")]
        return cls(
            levels,
            type_levels,
            fit_linear_predictor(LinearRegression(regParam=1e-4), aggregates, features),
            lead_weeks,
        )

    def score(
        self, bookings: DataFrame, room_types: DataFrame, bounds: Bounds
    ) -> DataFrame:
        """Add a ``predicted_price`` to each booking, clamped to ``bounds``. The booking's actual amounts are not used.

        A product with no sales history falls back to its list rate. If it has no list rate, it uses the average
        baseline for its room type, adjusted by the price premium of the hotel's other rooms.
        """
        if not self.type_levels:
            return bookings.withColumn("predicted_price", F.lit(None).cast("double"))
        overall_level = F.lit(fmean(self.type_levels.values()))
        type_level = F.coalesce(
            map_lookup(F.col("room_type"), self.type_levels), overall_level
        )
        premiums = self.levels.groupBy("hotel_id").agg(
            F.avg(F.col("level") - type_level).alias("premium")
        )
        products = self.levels.join(
            get_list_rates(room_types), list(PRODUCT_KEYS), "full"
        )
        with_products = lookup_join(
            with_lead_weeks(bookings, self.lead_weeks), products, *PRODUCT_KEYS
        )
        enriched = lookup_join(with_products, premiums, "hotel_id")

        level = F.coalesce(
            "level", F.log("base_rate"), type_level + F.zeroifnull("premium")
        )
        price = clamp(F.exp(level + self.circumstances), *bounds)
        return enriched.select(*bookings.columns, price.alias("predicted_price"))
