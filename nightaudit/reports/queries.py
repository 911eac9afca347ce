"""Business reports over a warehouse or an extract folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightaudit.plans import gold
from nightaudit.plans.entities import BOOKINGS, PAYMENTS
from nightaudit.reports import demand, occupancy, payments, prices, revenue
from nightaudit.warehouse import open_data


def kpi_trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly time series for the bookings, revenue and ADR charts in long format."""
    return gold.build_trend_series(open_data(spark, folder).reported_revenue())


def hotel_monthly_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly dashboard for each hotel."""
    data = open_data(spark, folder)
    return revenue.build_hotel_dashboard(data.bookings, data.inventory, data.hotels)


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return bookings, cancellations, revenue and ADR by month, city, channel and segment, with all subtotals."""
    return revenue.cube(open_data(spark, folder).bookings)


def top_hotels_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five hotels by revenue per city and month, with their market share."""
    data = open_data(spark, folder)
    return revenue.rank_top_hotels(data.bookings, data.hotels)


def hotel_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hotel's gap-filled monthly revenue series, with growth rate and running total."""
    data = open_data(spark, folder)
    return revenue.compute_revenue_growth(data.bookings, data.hotels, data.rules.window)


def stay_night_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return rooms sold, allocated revenue and rate per room-night by hotel and stay date."""
    return occupancy.compute_nightly_revenue(open_data(spark, folder).bookings)


def room_night_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly room-night ADR and RevPAR, which unlike the dashboard's are comparable with market benchmarks."""
    data = open_data(spark, folder)
    return occupancy.compute_room_night_kpis(data.bookings, data.inventory)


def booked_vs_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Compare rooms booked for each night with the hotel's reported capacity."""
    data = open_data(spark, folder)
    return occupancy.compute_overbooking(data.bookings, data.inventory)


def occupancy_rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hotel's daily and trailing seven-day occupancy."""
    return occupancy.compute_rolling_weekly_occupancy(
        open_data(spark, folder).inventory
    )


def booking_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Return booking pace per hotel and month at 90, 60, 30, 14, 7 and 0 days before arrival."""
    return demand.compute_booking_pace(open_data(spark, folder).bookings)


def lead_time_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    """Return cancellations by channel, segment and lead time."""
    return demand.summarize_cancellations_by_lead_time(
        open_data(spark, folder).bookings
    )


def booking_payment_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outstanding or overpaid balance of each valid booking."""
    data = open_data(spark, folder)
    return payments.compute_booking_balances(
        data.bookings, data.clean_or_orphaned(PAYMENTS)
    )


def receivables_aging(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return each hotel's aged receivables for completed stays at ``as_of`` (default: end of the reporting window)."""
    data = open_data(spark, folder)
    return payments.compute_receivables_aging(
        data.bookings, data.clean_or_orphaned(PAYMENTS), as_of or data.rules.window[1]
    )


def duplicate_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Return bookings with unrefunded duplicate charges."""
    data = open_data(spark, folder)
    return payments.find_duplicate_charges(
        data.bookings, data.clean_or_orphaned(PAYMENTS)
    )


def monthly_net_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly cash, net of refunds, with the revenue reported on the dashboard."""
    data = open_data(spark, folder)
    return payments.compute_monthly_net_cash(data.stored(BOOKINGS), data.payments)


def failed_payment_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Match each failed payment to the next successful payment for the same booking."""
    return payments.match_payment_recoveries(open_data(spark, folder).payments)


def rate_vs_base(spark: SparkSession, folder: str) -> DataFrame:
    """Compare achieved nightly rates with listed base rates by hotel and room type."""
    data = open_data(spark, folder)
    return prices.compare_to_list_rates(data.bookings, data.room_types)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return bookings whose prices pass range validation but are outliers for their hotel and room type."""
    return prices.find_price_outliers(open_data(spark, folder).stored(BOOKINGS))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and upper percentiles of nightly prices by city and room type."""
    return prices.estimate_price_percentiles(open_data(spark, folder).bookings)
