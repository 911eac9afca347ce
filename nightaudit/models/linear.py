"""Shared regression helpers: build feature expressions, fit with Spark ML and score with a column expression."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.numbers import clamp
from nightaudit.plans.entities import BOOKING_LABELS
from nightaudit.plans.gold import lead_days
from nightaudit.rules import Bounds

BUSINESS_MIX_COLUMNS = ("booking_channel", "market_segment")
# Lead times are clamped to this range of weeks by default, so that a mistyped year cannot distort the fit.
LEAD_WEEKS_RANGE = (0, 52)


def with_lead_weeks(bookings: DataFrame, bounds: Bounds) -> DataFrame:
    """Add ``lead_weeks``: the lead time rounded to weeks and clamped to ``bounds``, or null if a date is missing."""
    weeks = clamp(F.round(lead_days() / 7), *bounds)
    return bookings.withColumn("lead_weeks", F.when(lead_days().isNotNull(), weeks))


def one_hot_encode(value: Column, categories: Iterable) -> list[Column]:
    return [(value == category).cast("double") for category in categories]


def booking_features() -> list[Column]:
    """Return channel, segment and ``lead_weeks`` features, using each default label as the reference category."""
    features = [F.expr("zeroifnull(lead_weeks)"), F.expr("double(lead_weeks IS NULL)")]
    for column in BUSINESS_MIX_COLUMNS:
        labels = BOOKING_LABELS[column]
        features += one_hot_encode(
            F.col(column), sorted(set(labels.spellings.values()) - {labels.default})
        )
    return features


def fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    aggregates: DataFrame,
    features: Sequence[Column],
) -> Column:
    """Fit on aggregated rows with a ``label`` and a ``weight``, and return the linear predictor as an expression."""
    training = aggregates.select(
        "label", "weight", array_to_vector(F.array(*features)).alias("features")
    )
    model = estimator.setWeightCol("weight").fit(training)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
