"""Audits of raw rows that are dropped before the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.numbers import coalesce_zero, sum_if
from nightaudit.functions.predicates import is_not_blank
from nightaudit.functions.text import normalize_key
from nightaudit.operators.frames import explode_labelled_rows, union_by_name
from nightaudit.operators.joins import flag_matched, anti_join, lookup_join
from nightaudit.plans import silver
from nightaudit.plans.entities import (
    BOOKINGS,
    ENTITIES,
    HOTELS,
    PAYMENTS,
    ROOM_INVENTORY,
    Entity,
)
from nightaudit.plans.gold import is_confirmed
from nightaudit.plans.rejects import breaks_rules
from nightaudit.rules import Rules
from nightaudit.warehouse import HotelData


def count_dispositions(data: HotelData) -> DataFrame:
    """Count raw rows by dataset, disposition and quarantine status.

    The disposition (``fate``) is ``no_key``, ``lost_duplicate``, ``invalid`` or ``kept``. Only the top-ranked row per
    key is selected. Dropped duplicates are counted as keyed rows minus deduplicated rows, which avoids shuffling all
    rows of a hot key to one partition.
    """
    stage_counts, clean_tables = [], {}
    for entity in ENTITIES:
        rows = silver.normalised(
            entity, data.raw(entity), breaks_rules(entity, data.rules).alias("faulty")
        )
        deduplicated = silver.deduplicate_by_key(entity, rows, F.asc("faulty"))
        parent = clean_tables.get(entity.parent)
        clean_tables[entity] = silver.filter_valid_rows(
            entity, deduplicated, parent, data.rules
        )
        stage_counts.append(
            _count_rows_by_stage(
                entity, rows, deduplicated, parent, data.rules
            ).withColumn("dataset", F.lit(entity.dataset))
        )

    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("rows", "keyed", "winners", "kept")
    ]
    count_exprs = {
        "no_key": "rows - keyed",
        "lost_duplicate": "keyed - winners",
        "invalid": "winners - kept",
        "kept": "kept",
    }
    by_disposition = explode_labelled_rows(
        "fate",
        {name: {"row_count": F.expr(expr)} for name, expr in count_exprs.items()},
    )
    counts = (
        union_by_name(stage_counts)
        .groupBy("dataset", "rejected")
        .agg(*sums)
        .select("dataset", "rejected", by_disposition)
    )
    return counts.filter("row_count > 0").select(
        "dataset", "fate", "rejected", "row_count"
    )


def summarize_orphans(data: HotelData) -> DataFrame:
    """Return the raw foreign keys that have no clean parent, with their row counts and cause.

    The cause is ``no_key``, ``parent_dropped`` if cleaning removed that parent, or ``parent_unknown``.
    """
    parents = dict.fromkeys(entity.parent for entity in ENTITIES if entity.parent)
    orphans = union_by_name(_find_orphan_keys(data, parent) for parent in parents)
    cause = F.when(F.col("parent_key") == "", "no_key").when(
        F.col("was_sent"), "parent_dropped"
    )
    return orphans.select(
        "dataset",
        "parent_key",
        cause.otherwise("parent_unknown").alias("cause"),
        "orphan_rows",
    )


def measure_hotel_cascade(data: HotelData) -> DataFrame:
    """Measure the bookings, revenue, payments and inventory rows lost for each hotel dropped during cleaning.

    Lost rows are found by running the standard cleaning with the dropped hotels as the parent table.
    """
    raw_hotel_ids = (
        data.raw(HOTELS)
        .select(F.trim("hotel_id").alias("hotel_id"))
        .filter(is_not_blank("hotel_id"))
        .distinct()
    )
    dropped_hotels = anti_join(raw_hotel_ids, data.hotels, "hotel_id")
    bookings = silver.clean_table(
        BOOKINGS, data.raw(BOOKINGS), dropped_hotels, data.rules
    )
    inventory = silver.clean_table(
        ROOM_INVENTORY, data.raw(ROOM_INVENTORY), dropped_hotels, data.rules
    )
    payments = silver.clean_table(PAYMENTS, data.raw(PAYMENTS), None, data.rules)
    with_payment_counts = lookup_join(
        bookings,
        payments.groupBy("booking_id").agg(F.count("*").alias("payments")),
        "booking_id",
    )
    return (
        union_by_name([dropped_hotels, with_payment_counts, inventory])
        .groupBy("hotel_id")
        .agg(
            F.count("booking_id").alias("lost_bookings"),
            coalesce_zero(sum_if(is_confirmed(), "total_amount")).alias("lost_revenue"),
            F.zeroifnull(F.sum("payments")).alias("lost_payments"),
            F.count("date").alias("lost_inventory_rows"),
        )
    )


def _count_rows_by_stage(
    entity: Entity,
    rows: DataFrame,
    deduplicated: DataFrame,
    parent: DataFrame | None,
    rules: Rules,
) -> DataFrame:
    """Return partial counts of input, keyed, deduplicated and valid rows, with a ``rejected`` flag."""
    group_cols = ["faulty", *([entity.parent.key] if entity.parent else [])]
    has_key = is_not_blank(entity.key) if entity.key else F.lit(True)
    is_valid = silver.passes_checks(entity, rules)
    input_counts = rows.groupBy(*group_cols).agg(
        F.count("*").alias("rows"), F.count_if(has_key).alias("keyed")
    )
    dedup_counts = deduplicated.groupBy(*group_cols).agg(
        F.count("*").alias("winners"), F.count_if(is_valid).alias("kept")
    )
    flagged = silver.with_parent_flag(
        entity, union_by_name([input_counts, dedup_counts]), parent, "has_parent"
    )
    return flagged.selectExpr(
        "faulty OR NOT has_parent AS rejected",
        "rows",
        "keyed",
        "winners",
        "if(has_parent, kept, 0) AS kept",
    )


def _find_orphan_keys(data: HotelData, parent: Entity) -> DataFrame:
    key = normalize_key(parent.key).alias("parent_key")
    children = [entity for entity in ENTITIES if entity.parent is parent]
    foreign_keys = union_by_name(
        data.raw(child).select(F.lit(child.dataset).alias("dataset"), key)
        for child in children
    )
    key_counts = foreign_keys.groupBy("dataset", "parent_key").agg(
        F.count("*").alias("orphan_rows")
    )
    orphans = anti_join(
        key_counts,
        data.clean(parent).withColumnRenamed(parent.key, "parent_key"),
        "parent_key",
    )
    return flag_matched(
        orphans, data.raw(parent).select(key).distinct(), "parent_key", "was_sent"
    )
