"""Data-quality audits of booking deduplication, repair and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.numbers import coalesce_zero, sum_if
from nightaudit.functions.predicates import is_true, is_not_blank
from nightaudit.operators.frames import explode_labelled_rows
from nightaudit.operators.joins import lookup_join
from nightaudit.plans import silver
from nightaudit.plans.entities import BOOKING_LABELS, BOOKINGS
from nightaudit.plans.gold import checkin_month, is_confirmed
from nightaudit.rules import Rules
from nightaudit.schemas import MONEY_SUM


def summarize_duplicates(raw: DataFrame, hotels: DataFrame, rules: Rules) -> DataFrame:
    """Return one summary row per duplicated booking id.

    ``versions`` counts the distinct normalised rows and ``tied_versions`` those with the latest booking date; a value
    above one means the tie-breaker was applied. ``valid_version_lost`` flags ids dropped despite having a valid version.
    """
    keyed_rows = silver.filter_keyed_rows(BOOKINGS, silver.normalised(BOOKINGS, raw))
    duplicate_ids = keyed_rows.groupBy("booking_id").count().filter("count > 1")
    # Hot keys are expected here, so always salt the join, even below Spark's skew threshold.
    duplicates = lookup_join(
        keyed_rows, duplicate_ids, "booking_id", how="left_semi", always_salt=True
    )
    versions = duplicates.groupBy(*BOOKINGS.schema.names).agg(
        F.count("*").alias("copies")
    )
    validated = silver.with_validity(BOOKINGS, versions, hotels, rules)
    stats_by_date = validated.groupBy("booking_id", "booking_date").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min_by("valid", silver.ranked_row(BOOKINGS)).alias("best_is_valid"),
        F.bool_or("valid").alias("some_valid"),
    )
    # Wrap the date in a struct so that max_by sorts nulls lowest instead of ignoring them.
    recency = F.struct("booking_date")
    latest_is_valid = F.max_by("best_is_valid", recency)
    return stats_by_date.groupBy("booking_id").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum("versions").alias("versions"),
        F.max_by("versions", recency).alias("tied_versions"),
        latest_is_valid.alias("kept"),
        (~latest_is_valid & F.bool_or("some_valid")).alias("valid_version_lost"),
    )


def build_rule_scorecard(raw: DataFrame, hotels: DataFrame, rules: Rules) -> DataFrame:
    """For each check, count the normalised rows that pass, fail, evaluate to null, or are blocked only by that check."""
    rows = silver.with_parent_flag(
        BOOKINGS, silver.normalised(BOOKINGS, raw), hotels, "hotel"
    )
    checks = {
        "booking_id": is_not_blank("booking_id"),
        "hotel": F.col("hotel"),
        **BOOKINGS.checks(rules),
    }
    outcome_counts = rows.groupBy(
        *(check.alias(name) for name, check in checks.items())
    ).agg(F.count("*").alias("rows"))
    outcome_counts = outcome_counts.withColumn(
        "blockers", F.expr(" + ".join(f"int({name} IS NOT TRUE)" for name in checks))
    )

    conditions = {
        "passed_rows": "IS TRUE",
        "failed_rows": "IS FALSE",
        "unknown_rows": "IS NULL",
        "sole_blocker_rows": "IS NOT TRUE AND blockers = 1",
    }
    metrics = {
        name: {
            metric: F.expr(f"coalesce(sum(if({name} {cond}, rows, 0)), 0)")
            for metric, cond in conditions.items()
        }
        for name in checks
    }
    return outcome_counts.select(explode_labelled_rows("rule_name", metrics))


def summarize_label_mappings(raw: DataFrame) -> DataFrame:
    """Map each raw channel, segment and status to its normalised value, flagging fallbacks to the default."""
    unpivoted = raw.unpivot([], list(BOOKING_LABELS), "column_name", "raw_value")
    value_counts = unpivoted.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )
    cases = [
        (F.col("column_name") == name, labels)
        for name, labels in BOOKING_LABELS.items()
    ]
    mapped_value = F.coalesce(
        *(
            F.when(condition, labels.recognised("raw_value"))
            for condition, labels in cases
        )
    )
    default_value = F.coalesce(
        *(F.when(condition, labels.default) for condition, labels in cases)
    )
    return value_counts.select(
        "column_name",
        "raw_value",
        F.coalesce(mapped_value, default_value).alias("clean_value"),
        mapped_value.isNull().alias("defaulted"),
        "row_count",
    )


def measure_repair_impact(raw: DataFrame, hotels: DataFrame, rules: Rules) -> DataFrame:
    """Measure the clean bookings and revenue affected by a defaulted status or repaired nights, per check-in month.

    A value counts as source-provided if any raw row that normalises to the retained booking provides it. Those rows
    tie during deduplication, so using each flag as a final tie-breaker resolves this without an extra shuffle.
    """
    defaulted = (
        BOOKING_LABELS["booking_status"]
        .recognised("booking_status")
        .isNull()
        .alias("defaulted")
    )
    rows = silver.normalised(
        BOOKINGS, raw, defaulted, (~is_true(F.col("nights") > 0)).alias("repaired")
    )
    ranked = silver.ranked_row(BOOKINGS).alias("row")
    by_booking = silver.filter_keyed_rows(BOOKINGS, rows).groupBy(
        F.xxhash64("booking_id"), "booking_id"
    )
    top_ranked = by_booking.agg(
        *(
            F.min(F.struct(ranked, flag)).alias(f"by_{flag}")
            for flag in ("defaulted", "repaired")
        )
    )
    deduplicated = top_ranked.select(
        "by_defaulted.row.*", "by_defaulted.defaulted", "by_repaired.repaired"
    )

    by_month = silver.filter_valid_rows(BOOKINGS, deduplicated, hotels, rules).groupBy(
        checkin_month()
    )
    return by_month.agg(
        F.count("*").alias("total_bookings"),
        F.count_if("defaulted").alias("status_defaulted"),
        F.count_if("repaired").alias("nights_repaired"),
        coalesce_zero(sum_if(F.col("defaulted"), "total_amount")).alias(
            "defaulted_revenue"
        ),
        coalesce_zero(
            sum_if(~F.col("defaulted") & is_confirmed(), "total_amount")
        ).alias("stated_revenue"),
    )


def find_inconsistencies(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return clean bookings that fail a cross-field consistency check on city, nights, amount or booking date."""
    with_hotel_city = lookup_join(
        bookings, hotels.selectExpr("hotel_id", "city AS hotel_city"), "hotel_id"
    )
    amount_diff = (
        F.col("total_amount") - F.col("nights") * F.col("room_price_per_night")
    ).cast(MONEY_SUM)
    flags = {
        "city_mismatch": F.col("city") != F.col("hotel_city"),
        "nights_mismatch": F.col("nights")
        != F.datediff("checkout_date", "checkin_date"),
        "amount_mismatch": amount_diff != 0,
        "booked_after_checkin": is_true(F.col("booking_date") > F.col("checkin_date")),
    }
    inconsistent = with_hotel_city.withColumns(flags).filter(" OR ".join(flags))
    return inconsistent.select(
        "booking_id", "hotel_id", *flags, amount_diff.alias("amount_gap")
    )
