"""A daily price index adjusted for the mix of hotels and room types.

Fits the two-way fixed effects model ``log price = product effect + day effect`` by least squares. The number of
products is unbounded, but given the day effects each product effect is a mean and can be eliminated, leaving one
linear equation per day. Spark aggregates the coefficients, and the small system is solved directly on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.operators.frames import literal_frame
from nightaudit.plans.gold import is_confirmed
from nightaudit.reports.prices import PRICE_COLUMN, PRODUCT_KEYS
from nightaudit.schemas import BIGINT, DATE, DOUBLE, build_schema

_PRICE_INDEX_SCHEMA = build_schema(
    checkin_date=DATE, bookings=BIGINT, price_index=DOUBLE
)


def compute_price_index(bookings: DataFrame, window: tuple[date, date]) -> DataFrame:
    """Compute the price index for each check-in date in the window that has a confirmed booking.

    The busiest date is the base (100). The index is null for dates not connected to the base through shared products.
    """
    start_date = window[0]
    num_days = (window[1] - window[0]).days + 1
    adjacency, counts, deviations = _build_normal_equations(
        bookings.filter(is_confirmed()), start_date, num_days
    )
    effects = _solve_day_effects(adjacency, deviations, base=int(counts.argmax()))
    rows = [
        (
            start_date + timedelta(days=day),
            int(count),
            None if np.isnan(effect) else 100 * float(np.exp(effect)),
        )
        for day, (count, effect) in enumerate(zip(counts, effects, strict=True))
        if count
    ]
    return literal_frame(bookings.sparkSession, rows, _PRICE_INDEX_SCHEMA)


def _build_normal_equations(
    bookings: DataFrame, start_date: date, num_days: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weighted day adjacency matrix, daily booking counts and daily log-price deviations from product means."""
    by_product_day = bookings.groupBy(
        *PRODUCT_KEYS, F.datediff("checkin_date", F.lit(start_date)).alias("day")
    )
    sales_df = by_product_day.agg(
        F.count("*").alias("bookings"), F.sum(F.log(PRICE_COLUMN)).alias("log_prices")
    )
    # collect_list is bounded: each product has at most one entry per day in the window, regardless of booking count.
    products_df = sales_df.groupBy(*PRODUCT_KEYS).agg(
        F.collect_list(F.struct("day", "bookings", "log_prices")).alias("sales")
    )
    partial_sums_df = products_df.select("sales").mapInArrow(
        _make_equation_aggregator(num_days), "place bigint, value double"
    )
    totals = (
        partial_sums_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    )
    system = np.zeros((num_days, num_days + 2))
    system.flat[totals["place"].to_numpy()] = totals["value"].to_numpy()
    return system[:, :num_days], system[:, num_days], system[:, num_days + 1]


def _make_equation_aggregator(
    num_days: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        system = np.zeros((num_days, num_days + 2))
        for batch in batches:
            sales = batch["sales"].flatten()
            product_indices = np.repeat(
                np.arange(batch.num_rows), batch["sales"].value_lengths()
            )
            counts, log_prices = np.zeros((2, batch.num_rows, num_days))
            counts[product_indices, sales.field("day")] = sales.field("bookings")
            log_prices[product_indices, sales.field("day")] = sales.field("log_prices")
            shares = counts / counts.sum(axis=1, keepdims=True)
            deviations = log_prices - shares * log_prices.sum(axis=1, keepdims=True)
            system += np.column_stack(
                [counts.T @ shares, counts.sum(axis=0), deviations.sum(axis=0)]
            )
        nonzero_indices = np.flatnonzero(system)
        yield pa.record_batch(
            {"place": nonzero_indices, "value": system.flat[nonzero_indices]}
        )

    return aggregate_partition


def _solve_day_effects(
    adjacency: np.ndarray, deviations: np.ndarray, base: int
) -> np.ndarray:
    """Solve for each day's effect relative to the base day. Days not connected to the base get NaN."""
    connected = np.arange(len(adjacency)) == base
    while (
        reachable := connected | adjacency[connected].any(axis=0)
    ).sum() > connected.sum():
        connected = reachable
    connected[base] = False
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.full(len(adjacency), np.nan)
    effects[base] = 0.0
    effects[connected] = np.linalg.solve(
        laplacian[np.ix_(connected, connected)], deviations[connected]
    )
    return effects
