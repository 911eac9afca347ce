"""Queries that fit and apply the models to a warehouse or an extract folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.models import occupancy, peers
from nightaudit.models.anomalies import score_anomalies
from nightaudit.models.cancellation import CancellationModel
from nightaudit.models.price import PriceModel
from nightaudit.models.price_index import compute_price_index
from nightaudit.plans.entities import BOOKINGS, PAYMENTS
from nightaudit.plans.gold import is_cancelled
from nightaudit.warehouse import open_data

SCORING_START_DATE = date(2025, 11, 1)
FORECAST_PERIOD = (date(2025, 12, 1), date(2025, 12, 31))


def cancellation_model(
    spark: SparkSession, folder: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Train on earlier stays and return each later booking's cancellation probability and actual outcome."""
    train_df, test_df = _train_test_split(
        open_data(spark, folder).stored(BOOKINGS), scored_from
    )
    scored_df = CancellationModel.fit(train_df).score(test_df)
    return scored_df.select(
        "booking_id", is_cancelled().alias("cancelled"), "cancel_probability"
    )


def room_price_model(
    spark: SparkSession, folder: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Train on earlier stays and return each later booking's actual and predicted nightly price."""
    data = open_data(spark, folder)
    train_df, test_df = _train_test_split(data.stored(BOOKINGS), scored_from)
    scored_df = PriceModel.fit(train_df).score(
        test_df, data.room_types, data.rules.nightly_price
    )
    return scored_df.select("booking_id", "room_price_per_night", "predicted_price")


def occupancy_forecast(
    spark: SparkSession, folder: str, period: tuple[date, date] = FORECAST_PERIOD
) -> DataFrame:
    """Backtest each hotel's daily occupancy forecast over the period, returning forecast and actual rates."""
    return occupancy.backtest(open_data(spark, folder).inventory, *period)


def hotel_peer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster hotels into four peer groups by business mix for like-for-like comparison."""
    return peers.assign_peer_groups(
        peers.compute_business_mix(open_data(spark, folder).bookings)
    )


def mix_adjusted_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily price index that, unlike ADR, controls for the mix of hotels and room types sold."""
    data = open_data(spark, folder)
    return compute_price_index(data.bookings, data.rules.window)


def booking_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all clean bookings by anomaly score, with the main reason for each score."""
    data = open_data(spark, folder)
    return score_anomalies(data.stored(BOOKINGS), data.clean_or_orphaned(PAYMENTS))


def _train_test_split(
    bookings: DataFrame, scored_from: date
) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("checkin_date") < scored_from
    return bookings.filter(is_train), bookings.filter(~is_train)
