"""Forecast daily occupancy for each hotel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.numbers import clamp
from nightaudit.operators.joins import lookup_join
from nightaudit.sources.scratch import materialize

# Friday and Saturday nights (Monday = 0), when occupancy rises at resorts and drops at business hotels.
_WEEKEND_DAYS = (4, 5)
# Number of observed days at which an effect is shrunk by half. Weekend effects vary widely between hotels, while
# individual day-of-week effects vary little.
_WEEKEND_PRIOR_DAYS = 0.5
_WEEKDAY_PRIOR_DAYS = 30.0
# Ridge penalty: daily noise variance over the prior variance of the daily slope. Shrinks trends fitted on little data.
_TREND_PRIOR = (0.06 / 0.0005) ** 2


def compute_daily_rates(inventory: DataFrame) -> DataFrame:
    """Compute the unrounded occupancy ``rate`` for each hotel and reported date."""
    return inventory.groupBy("hotel_id", "date").agg(
        (F.sum("occupied_rooms") / F.sum("available_rooms")).alias("rate")
    )


def forecast(rates: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return a ``forecast_rate`` per hotel for every ``date`` from ``start_date`` to ``end_date``, inclusive.

    Only hotels with a rate before ``start_date`` are included. The forecast combines a per-hotel level and weekly
    seasonality with a linear trend shared by all hotels.
    """
    day_offset = F.datediff("date", F.lit(start_date))
    weekday_stats = materialize(
        rates.filter(F.col("date") < start_date)
        .groupBy("hotel_id", F.weekday("date").alias("weekday"))
        .agg(
            F.count("*").alias("days"),
            F.avg("rate").alias("mean_rate"),
            F.avg(day_offset).alias("mean_day"),
            F.regr_sxy("rate", day_offset).alias("comovement"),
            F.regr_sxx("rate", day_offset).alias("spread"),
        )
    )
    trend = (
        weekday_stats.agg(
            F.sum("comovement") / (F.sum("spread") + _TREND_PRIOR)
        ).first()[0]
        or 0.0
    )

    profiles = _compute_weekly_profiles(
        weekday_stats.withColumn(
            "usual", F.col("mean_rate") - F.col("mean_day") * trend
        )
    )
    horizon = profiles.withColumn(
        "date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )
    day_type_effect = F.when(
        F.weekday("date").isin(*_WEEKEND_DAYS), F.col("weekend_effect")
    ).otherwise(F.col("midweek_effect"))
    day_effect = F.try_element_at("day_effects", F.weekday("date"))
    rate = (
        F.col("level")
        + F.zeroifnull(day_type_effect)
        + F.zeroifnull(day_effect)
        + day_offset * trend
    )
    return horizon.select(
        "hotel_id", "date", clamp(rate, 0.0, 1.0).alias("forecast_rate")
    )


def backtest(inventory: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Join the forecast for the period with the ``actual_rate``, which is null for unreported dates."""
    rates = compute_daily_rates(inventory)
    joined = lookup_join(
        forecast(rates, start_date, end_date),
        rates.filter(F.col("date").between(start_date, end_date)),
        "hotel_id",
        "date",
    )
    return joined.selectExpr(
        "hotel_id", "date AS forecast_date", "rate AS actual_rate", "forecast_rate"
    )


def _compute_weekly_profiles(weekday_stats: DataFrame) -> DataFrame:
    """Aggregate up to seven weekday rows per hotel into a level and shrunken weekend, midweek and per-day effects."""
    hotel_window = Window.partitionBy("hotel_id")
    is_weekend = F.col("weekday").isin(*_WEEKEND_DAYS)
    days = F.col("days")
    deviation = F.col("usual") - F.col("level")

    def estimate_effect(condition: Column) -> Column:
        weight = F.when(condition, days)
        return F.sum(weight * deviation).over(hotel_window) / (
            F.sum(weight).over(hotel_window) + _WEEKEND_PRIOR_DAYS
        )

    with_level = weekday_stats.withColumn(
        "level",
        F.sum(days * F.col("usual")).over(hotel_window)
        / F.sum(days).over(hotel_window),
    )
    with_effects = with_level.withColumns(
        {
            "weekend_effect": estimate_effect(is_weekend),
            "midweek_effect": estimate_effect(~is_weekend),
        }
    )
    residual = deviation - F.when(is_weekend, F.col("weekend_effect")).otherwise(
        F.col("midweek_effect")
    )
    day_effect = F.struct("weekday", residual * days / (days + _WEEKDAY_PRIOR_DAYS))
    profiles = with_effects.groupBy(
        "hotel_id", "level", "weekend_effect", "midweek_effect"
    )
    return profiles.agg(
        F.map_from_entries(F.collect_list(day_effect)).alias("day_effects")
    )
