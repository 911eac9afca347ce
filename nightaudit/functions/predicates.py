"""Predicate helpers for SQL's three-valued logic, where a comparison with null is neither true nor false."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains any non-space character. Never returns null."""
    return is_true(F.trim(text) != "")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is null if none is false and at least one is null."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is null if none is true and at least one is null."""
    return reduce(or_, conditions)
