"""Date and timestamp arithmetic.

Timestamps are UTC values stored as ``timestamp_ntz``. Several Spark timestamp functions convert them via the session
time zone, which shifts values around daylight-saving transitions, so these helpers use interval arithmetic instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def month_label(date_col: Column | str) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds between two timestamp columns; negative if the end precedes the start."""
    seconds = (F.col(end_col) - F.col(start_col)).cast("decimal(20,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def format_run_id(timestamp_col: str) -> Column:
    """A timestamp column cut to whole seconds and written as a run id, such as ``20260314T091500Z``."""
    truncated = F.substring_index(F.col(timestamp_col).cast("string"), ".", 1)
    return F.concat(F.translate(truncated, " -:", "T"), F.lit("Z"))
