"""Exact decimal arithmetic for money and rates."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from nightaudit.schemas import MONEY_SUM


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient as a bigint."""
    return F.call_function("div", dividend, divisor)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, result_type: DecimalType
) -> Column:
    """Divide two counts or amounts, rounding once with ties away from zero; return null if the denominator is 0.

    Spark's decimal division first rounds to an intermediate scale, and this double rounding can change the last digit
    for denominators in the billions. Integer division in half-units keeps exactly what the final rounding needs.
    """
    scale_factor = 2 * 10**result_type.scale
    amount = (F.col(numerator) if isinstance(numerator, str) else numerator).cast(
        MONEY_SUM
    )
    half_units = integer_divide(amount * scale_factor, F.nullifzero(denominator))
    return (half_units * F.lit(1 / Decimal(scale_factor))).cast(result_type)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null becomes the lower bound."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def bucketize(value: Column, upper_bounds: Mapping[str, int], beyond: str) -> Column:
    """Return the label of the first bucket with ``value <= upper_bound``, else ``beyond``. Null stays null."""
    cases = (
        F.when(value <= upper_bound, label)
        for label, upper_bound in upper_bounds.items()
    )
    return F.coalesce(*cases, F.when(value.isNotNull(), beyond))


def sum_if(condition: Column, amount_col: str) -> Column:
    """Sum a column over the rows that match the condition; return null if none match."""
    return F.sum(F.when(condition, F.col(amount_col)))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to ``MONEY_SUM``."""
    return F.zeroifnull(amount).cast(MONEY_SUM)
