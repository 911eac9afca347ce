"""Predict the probability that a booking is cancelled."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.models.linear import (
    BUSINESS_MIX_COLUMNS,
    LEAD_WEEKS_RANGE,
    booking_features,
    fit_linear_predictor,
    with_lead_weeks,
)
from nightaudit.operators.frames import explode_labelled_rows
from nightaudit.operators.joins import lookup_join
from nightaudit.plans.gold import is_cancelled
from nightaudit.rules import Bounds
from nightaudit.sources.scratch import materialize

# Prior standard deviation of the per-hotel offsets, in log-odds.
_HOTEL_PRIOR_STDDEV = 0.5
# Added to both classes in every group to keep the coefficients finite when the training data has only one class.
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class CancellationModel:
    """Logistic regression on channel, segment and lead time, plus a per-hotel offset.

    Offsets are shrunk towards zero, more strongly for hotels with fewer bookings. Unseen hotels get a zero offset.
    """

    log_odds: Column
    hotel_offsets: DataFrame
    lead_weeks: Bounds

    @classmethod
    def fit(
        cls, history: DataFrame, lead_weeks: Bounds = LEAD_WEEKS_RANGE
    ) -> CancellationModel:
        """Fit the model on cleaned bookings. If the input is empty, every predicted probability is 0.5."""
        group_cols = [*BUSINESS_MIX_COLUMNS, "lead_weeks"]
        counts = [
            F.count("*").alias("bookings"),
            F.count_if(is_cancelled()).alias("cancelled"),
        ]
        hotel_counts = materialize(
            with_lead_weeks(history, lead_weeks)
            .groupBy("hotel_id", *group_cols)
            .agg(*counts)
        )

        log_odds = F.lit(0.0)
        if not hotel_counts.isEmpty():
            class_counts = {
                0: F.sum("bookings") - F.sum("cancelled"),
                1: F.sum("cancelled"),
            }
            weights = {
                label: {"weight": count + _PSEUDO_COUNT}
                for label, count in class_counts.items()
            }
            aggregates = hotel_counts.groupBy(*group_cols).agg(
                explode_labelled_rows("label", weights)
            )
            log_odds = fit_linear_predictor(
                LogisticRegression(regParam=1e-4), aggregates, booking_features()
            )

        probability = _sigmoid(log_odds)
        residual_sum = F.sum(F.col("cancelled") - F.col("bookings") * probability)
        fisher_information = F.sum(F.col("bookings") * probability * (1 - probability))
        offset = residual_sum / (fisher_information + _HOTEL_PRIOR_STDDEV**-2)
        return cls(
            log_odds,
            hotel_counts.groupBy("hotel_id").agg(offset.alias("hotel_offset")),
            lead_weeks,
        )

    def score(self, bookings: DataFrame) -> DataFrame:
        """Add a ``cancel_probability`` to each booking. The booking's actual status is not used."""
        with_offsets = lookup_join(
            with_lead_weeks(bookings, self.lead_weeks), self.hotel_offsets, "hotel_id"
        )
        probability = _sigmoid(self.log_odds + F.zeroifnull("hotel_offset"))
        return with_offsets.select(
            *bookings.columns, probability.alias("cancel_probability")
        )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
