"""Rank cleaned bookings by how anomalous they and their payments are.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). It is unsupervised and makes no
distributional assumptions, which matters because the data is multimodal: a 30 percent deposit and a full payment are
both normal, while amounts in between are not.
"""

from __future__ import annotations

from collections import defaultdict
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.text import map_lookup
from nightaudit.operators.joins import lookup_join
from nightaudit.plans.gold import is_cancelled, lead_days
from nightaudit.reports.payments import with_payment_totals
from nightaudit.reports.prices import PRICE_COLUMN, PRODUCT_KEYS, compute_median_prices
from nightaudit.sources.scratch import materialize

_UNKNOWN_BIN = -(2**31)


def score_anomalies(
    bookings: DataFrame, payments: DataFrame, num_linear_bins: int = 16
) -> DataFrame:
    """Return every booking with an ``anomaly_score`` and its ``main_reason``, sorted by descending score.

    Each feature contributes the log ratio of the modal bin's count to the count of the booking's bin, among bookings
    with the same cancellation status. A booking in the modal bin of every feature scores 0 and has a null reason.

    Each feature has ``num_linear_bins`` equal-width bins on either side of zero, then two log-scale bins per doubling.
    This separates extreme outliers while keeping the histograms small. Null values get a dedicated bin.
    """
    price_cols = ["nights", PRICE_COLUMN, "usual_price", "total_amount"]
    output_cols = [
        "booking_id",
        "hotel_id",
        "booking_status",
        *price_cols,
        "paid",
        "refunded",
        "failed_attempts",
    ]
    bins = {
        name: _assign_bin(value, num_linear_bins)
        for name, value in _scaled_features().items()
    }
    enriched = lookup_join(
        with_payment_totals(bookings, payments),
        compute_median_prices(bookings),
        *PRODUCT_KEYS,
    )
    binned = materialize(
        enriched.select(
            *output_cols, *(value.alias(name) for name, value in bins.items())
        )
    )

    scores = _compute_feature_scores(binned, list(bins))
    top_feature = F.greatest(
        *(
            F.struct(F.col(name).alias("size"), F.lit(name).alias("trait"))
            for name in scores
        )
    )
    scored = binned.withColumns(scores).select(
        *output_cols,
        sum(map(F.col, scores)).alias("anomaly_score"),
        F.when(top_feature["size"] > 0, top_feature["trait"]).alias("main_reason"),
    )
    return scored.orderBy(F.desc("anomaly_score"), "booking_id")


def _scaled_features() -> dict[str, Column]:
    """Return the feature expressions, each scaled to a bin width of one."""

    def smoothed_ratio(amount_col: str, expected: Column) -> Column:
        return (F.col(amount_col).cast("double") + 1) / (expected.cast("double") + 1)

    # A mistyped night count should be penalized only once, so the other features use the more plausible stay length.
    stated_nights = F.col("nights")
    derived_nights = F.datediff("checkout_date", "checkin_date")
    stated_error, derived_error = (
        F.log(smoothed_ratio("total_amount", F.col(PRICE_COLUMN) * nights))
        for nights in (stated_nights, derived_nights)
    )
    return {
        "price_for_room": F.log(smoothed_ratio(PRICE_COLUMN, F.col("usual_price"))) * 4,
        "total_for_stay": F.when(
            F.abs(derived_error) < F.abs(stated_error), derived_error
        ).otherwise(stated_error)
        * 4,
        "share_paid": smoothed_ratio("paid", F.col("total_amount")) * 4,
        "share_refunded": F.expr("double(refunded) / (double(paid) + 1)") * 4,
        "failed_payments": F.col("failed_attempts"),
        "length_of_stay": F.log2(
            F.greatest(F.least(stated_nights, derived_nights), F.lit(1))
        ),
        "nights_against_dates": F.signum(stated_nights - derived_nights),
        "lead_time": F.floor(lead_days() / 30),
    }


def _assign_bin(value: Column, num_linear_bins: int) -> Column:
    log_bin = F.signum(value) * (
        num_linear_bins + 2 * F.log2(F.abs(value) / num_linear_bins)
    )
    return F.coalesce(
        F.rint(F.when(F.abs(value) > num_linear_bins, log_bin).otherwise(value)).cast(
            "int"
        ),
        F.lit(_UNKNOWN_BIN),
    )


def _compute_feature_scores(
    binned: DataFrame, feature_cols: list[str]
) -> dict[str, Column]:
    """Return each feature's outlier score as an expression over its bin. Collects at most a few hundred bin counts."""
    unpivoted = binned.unpivot(
        [is_cancelled().alias("cancelled")], feature_cols, "trait", "bin"
    )
    histograms = defaultdict(dict)
    for cancelled, feature, bin_id, count in (
        unpivoted.groupBy("cancelled", "trait", "bin").count().collect()
    ):
        histograms[feature, cancelled][bin_id] = count

    def score_feature(feature: str, cancelled: bool) -> Column:
        counts = histograms[feature, cancelled] or {0: 1}
        return map_lookup(
            F.col(feature),
            {
                bin_id: log(max(counts.values()) / count)
                for bin_id, count in counts.items()
            },
        )

    return {
        feature: F.when(is_cancelled(), score_feature(feature, True)).otherwise(
            score_feature(feature, False)
        )
        for feature in feature_cols
    }
