"""Reports on payments received, which dashboard revenue does not account for."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.dates import month_label, month_start
from nightaudit.functions.numbers import bucketize, coalesce_zero, sum_if
from nightaudit.operators.frames import union_by_name
from nightaudit.operators.joins import lookup_join
from nightaudit.plans import gold
from nightaudit.schemas import MONEY, MONEY_SUM

PAID = "Paid"
FAILED = "Failed"
REFUNDED = "Refunded"
# Maps each receivables aging bucket to its inclusive upper bound in days.
AGING_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90}


def with_payment_totals(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``paid``, ``refunded`` and ``failed_attempts`` totals to each booking, defaulting to 0."""
    totals = payments.groupBy("booking_id").agg(
        _sum_amount_for_status(PAID).alias("paid"),
        _sum_amount_for_status(REFUNDED).alias("refunded"),
        F.count_if(_has_status(FAILED)).alias("failed_attempts"),
    )
    return lookup_join(bookings, totals, "booking_id").fillna(
        0, ["paid", "refunded", "failed_attempts"]
    )


def compute_booking_balances(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each booking's balance after payments and refunds. The amount due is 0 for cancelled bookings."""
    amount_due = _amount_due()
    balance = (amount_due - F.col("paid") + F.col("refunded")).cast(MONEY_SUM)
    return with_payment_totals(bookings, payments).select(
        "booking_id",
        "hotel_id",
        amount_due.alias("amount_due"),
        "paid",
        "refunded",
        "failed_attempts",
        balance.alias("balance"),
        F.when(balance > 0, "owed")
        .when(balance < 0, "overpaid")
        .otherwise("settled")
        .alias("settlement"),
    )


def compute_receivables_aging(
    bookings: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate unpaid balances of confirmed stays completed by ``as_of``, by hotel and bucket of days since check-out.

    Payments dated after ``as_of`` are excluded; payments with a null date are included.
    """
    completed_stays = bookings.filter(
        gold.is_confirmed() & (F.col("checkout_date") <= as_of)
    )
    payments_to_date = payments.filter(
        F.isnull("payment_date") | (F.col("payment_date") <= as_of)
    )
    balance = F.col("total_amount") - F.col("paid") + F.col("refunded")
    age_band = bucketize(
        F.datediff(F.lit(as_of), "checkout_date"), AGING_BANDS, beyond="91+"
    ).alias("age_band")
    receivables = (
        with_payment_totals(completed_stays, payments_to_date)
        .filter(balance > 0)
        .groupBy("hotel_id", age_band)
    )
    return receivables.agg(
        F.count("*").alias("open_bookings"),
        F.sum(balance).cast(MONEY_SUM).alias("amount_owed"),
    )


def find_duplicate_charges(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Find bookings with unrefunded duplicate charges (same amount, different payment IDs).

    Equal payments are treated as instalments only if the net amount paid exactly matches the amount due, which is 0
    for cancelled bookings. For underpaid bookings, ``refund_due`` is the duplicate amount minus all refunds. For
    overpaid bookings, it is the overpayment, capped at the duplicate amount.
    """
    payment_counts = payments.groupBy(
        "booking_id", "payment_status", "paid_amount"
    ).count()
    duplicate_count = F.when(_has_status(PAID), F.col("count") - 1)
    subtotal = F.col("count") * F.col("paid_amount")
    booking_totals = payment_counts.groupBy("booking_id").agg(
        F.sum(duplicate_count).alias("repeated_charges"),
        F.sum(duplicate_count * F.col("paid_amount"))
        .cast(MONEY_SUM)
        .alias("repeated_amount"),
        F.sum(
            F.when(_has_status(PAID), subtotal).when(_has_status(REFUNDED), -subtotal)
        )
        .cast(MONEY_SUM)
        .alias("net_paid"),
        F.sum(F.when(_has_status(REFUNDED), subtotal).otherwise(0))
        .cast(MONEY_SUM)
        .alias("refunded"),
    )
    candidates = lookup_join(
        bookings,
        booking_totals.filter("repeated_amount > 0"),
        "booking_id",
        how="inner",
    )
    overpayment = F.col("net_paid") - _amount_due()
    duplicate_amount = F.col("repeated_amount")
    refund_due = F.when(
        overpayment >= 0, F.least(duplicate_amount, overpayment)
    ).otherwise(duplicate_amount - F.col("refunded"))
    output_cols = [
        "booking_id",
        "hotel_id",
        _amount_due().alias("amount_due"),
        "net_paid",
        "repeated_charges",
    ]
    return candidates.select(
        *output_cols, refund_due.cast(MONEY_SUM).alias("refund_due")
    ).filter("refund_due > 0")


def compute_monthly_net_cash(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare net cash by payment month with revenue by check-in month. Undated payments get a separate row."""
    cash = payments.select(
        month_start("payment_date").alias("month"), "payment_status", "paid_amount"
    )
    stays = bookings.select(gold.checkin_month(), "booking_status", "total_amount")
    by_month = union_by_name([cash, stays]).groupBy("month")
    return by_month.agg(
        F.coalesce(month_label("month"), F.lit("undated")).alias("period"),
        _sum_amount_for_status(PAID).alias("paid"),
        _sum_amount_for_status(REFUNDED).alias("refunded"),
        _sum_amount_for_status(FAILED).alias("failed"),
        (_sum_amount_for_status(PAID) - _sum_amount_for_status(REFUNDED))
        .cast(MONEY_SUM)
        .alias("net_cash"),
        coalesce_zero(sum_if(gold.is_confirmed(), "total_amount")).alias(
            "reported_revenue"
        ),
    ).drop("month")


def match_payment_recoveries(payments: DataFrame) -> DataFrame:
    """Match each failed payment to its booking's first successful payment on or after the same date, if any.

    Payments are pre-aggregated by booking and date, so window partitions are bounded by the number of dates even for
    skewed bookings, and each failed payment joins to at most one row.
    """
    daily_keys = ["booking_id", "payment_date"]
    first_paid = F.min(
        F.when(_has_status(PAID), F.struct("payment_date", "payment_id"))
    )
    dated_payments = payments.filter(
        F.isnotnull("payment_date") & ~_has_status(REFUNDED)
    )
    daily_summary = dated_payments.groupBy(*daily_keys).agg(
        first_paid.alias("first_paid"),
        F.bool_or(_has_status(FAILED)).alias("has_failure"),
    )
    lookahead_window = Window.partitionBy("booking_id").orderBy(F.desc("payment_date"))
    recoveries = daily_summary.withColumn(
        "recovery", F.min("first_paid").over(lookahead_window)
    ).filter("has_failure")
    return lookup_join(
        payments.filter(_has_status(FAILED)), recoveries, *daily_keys
    ).selectExpr(
        "payment_id",
        "booking_id",
        "payment_date AS failed_date",
        "recovery.payment_id AS recovery_payment_id",
        "datediff(recovery.payment_date, payment_date) AS days_to_recovery",
    )


def _amount_due() -> Column:
    return F.when(gold.is_confirmed(), F.col("total_amount")).otherwise(0).cast(MONEY)


def _has_status(status: str) -> Column:
    return F.col("payment_status") == status


def _sum_amount_for_status(status: str) -> Column:
    return coalesce_zero(sum_if(_has_status(status), "paid_amount"))
