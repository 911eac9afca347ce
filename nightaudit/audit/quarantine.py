"""Reports on the reject table."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.json_rows import with_json_fields
from nightaudit.functions.predicates import is_not_blank
from nightaudit.operators.joins import lookup_join
from nightaudit.operators.quantiles import exact_quantiles
from nightaudit.plans import silver
from nightaudit.plans.entities import BOOKINGS
from nightaudit.plans.rejects import source_table
from nightaudit.rules import Rules


def count_by_reason(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("reason").agg(F.count("*").alias("rejected_count"))


def find_recurring_rejects(rejects: DataFrame) -> DataFrame:
    """Return rows rejected in at least two runs, matched on their exact ``row_data`` text."""
    grouped = rejects.filter(F.isnotnull("row_data")).groupBy(
        "source_table", "row_data"
    )
    return grouped.agg(
        F.count_distinct("run_id").alias("run_count"),
        F.count("*").alias("reject_count"),
        F.min("rejected_at").alias("first_rejected_at"),
        F.max("rejected_at").alias("last_rejected_at"),
    ).filter("run_count >= 2")


def detect_reject_spikes(rejects: DataFrame, factor: int = 3) -> DataFrame:
    """Return runs whose reject count for a table exceeds ``factor`` times that table's baseline.

    The baseline is the median over runs with at least one reject for the table. This surfaces broken exports, which
    seldom fail a run.
    """
    reject_counts = rejects.groupBy("source_table", "run_id").agg(
        F.min("rejected_at").alias("rejected_at"), F.count("*").alias("rejected_rows")
    )
    baseline = exact_quantiles(
        reject_counts, ["source_table"], "rejected_rows", {"usual_rows": Fraction(1, 2)}
    ).drop("group_size")
    return lookup_join(reject_counts, baseline, "source_table").filter(
        F.col("rejected_rows") > F.col("usual_rows") * factor
    )


def revalidate_bookings(
    rejects: DataFrame, hotels: DataFrame, rules: Rules
) -> DataFrame:
    """Revalidate each quarantined booking independently as ``accepted``, ``still_invalid`` or ``unreadable``.

    Bookings are often rejected only because of a late-arriving hotel record; those are reported as accepted.
    """
    booking_rejects = rejects.filter(
        F.col("source_table") == source_table(BOOKINGS)
    ).select("rejected_id", "row_data")
    parsed = with_json_fields(booking_rejects, "row_data", BOOKINGS.schema, "readable")
    validated = silver.with_validity(
        BOOKINGS,
        silver.normalised(BOOKINGS, parsed, "rejected_id", "readable"),
        hotels,
        rules,
    )

    is_readable = F.col("readable")
    outcome = F.when(~is_readable, "unreadable").when(
        F.col("valid") & is_not_blank("booking_id"), "accepted"
    )
    output_cols = ["booking_id", "hotel_id", "booking_status", "total_amount"]
    return validated.select(
        "rejected_id",
        outcome.otherwise("still_invalid").alias("outcome"),
        *(F.when(is_readable, F.col(name)).alias(name) for name in output_cols),
    )
