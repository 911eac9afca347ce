"""Booking change tracking: snapshot diffs and SCD Type 2 version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.functions.numbers import coalesce_zero
from nightaudit.operators.dedupe import first_per_key
from nightaudit.operators.joins import semi_join
from nightaudit.plans import silver
from nightaudit.plans.entities import BOOKINGS, CONFIRMED
from nightaudit.rules import Rules
from nightaudit.schemas import MONEY_SUM

TRACKED_COLUMNS = (
    "hotel_id",
    "checkin_date",
    "nights",
    "booking_status",
    "total_amount",
)


def snapshot_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the bookings that differ between two clean snapshots, with their changed columns and revenue delta."""
    value_columns = [name for name in BOOKINGS.schema.names if name != "booking_id"]
    old_rows = old_df.select("booking_id", F.struct(*value_columns).alias("old"))
    joined = old_rows.join(
        new_df.select("booking_id", F.struct(*value_columns).alias("new")),
        "booking_id",
        "full",
    )

    def confirmed_revenue(side: str) -> Column:
        return coalesce_zero(
            F.when(
                F.col(f"{side}.booking_status") == CONFIRMED,
                F.col(f"{side}.total_amount"),
            )
        )

    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    changed_columns = [
        F.when(F.expr(f"old.{name} IS DISTINCT FROM new.{name}"), name)
        for name in value_columns
    ]
    return joined.filter("old IS DISTINCT FROM new").select(
        "booking_id",
        change_type.alias("change_type"),
        F.when(change_type == "updated", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        (confirmed_revenue("new") - confirmed_revenue("old"))
        .cast(MONEY_SUM)
        .alias("revenue_change"),
    )


def diff_incoming_bookings(
    raw: DataFrame, incoming: DataFrame, hotels: DataFrame, rules: Rules
) -> DataFrame:
    """Return the ``snapshot_diff`` of the clean bookings before and after adding ``incoming`` to ``raw``.

    Only booking IDs present in ``incoming`` are compared, since all other bookings are unchanged.
    """
    updates = silver.deduplicate_by_key(BOOKINGS, silver.normalised(BOOKINGS, incoming))
    existing = silver.deduplicate_by_key(
        BOOKINGS, semi_join(silver.normalised(BOOKINGS, raw), updates, "booking_id")
    )
    merged = silver.deduplicate_by_key(BOOKINGS, existing.union(updates))
    return snapshot_diff(
        *(
            silver.filter_valid_rows(BOOKINGS, df, hotels, rules)
            for df in (existing, merged)
        )
    )


def versions(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each booking's ``TRACKED_COLUMNS``.

    Each version is valid from its booking date until that of the next version. Rows are first deduplicated by booking
    and date, which limits skew by capping each window partition at one row per day.
    """
    dated = silver.filter_keyed_rows(BOOKINGS, silver.normalised(BOOKINGS, raw)).filter(
        "booking_date IS NOT NULL"
    )
    daily = first_per_key(
        dated, ["booking_id", "booking_date"], silver.preference(BOOKINGS)
    )
    states = daily.select(
        "booking_id",
        F.col("booking_date").alias("valid_from"),
        F.struct(*TRACKED_COLUMNS).alias("state"),
    )
    window = Window.partitionBy("booking_id").orderBy("valid_from")
    changes = states.withColumn("previous", F.lag("state").over(window)).filter(
        "state IS DISTINCT FROM previous"
    )
    return changes.select(
        "booking_id",
        F.row_number().over(window).alias("version_no"),
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        "state.*",
    )
