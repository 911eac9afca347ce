"""Data-quality queries over a warehouse or an extract folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightaudit.plans.entities import BOOKINGS, ENTITIES, HOTELS
from nightaudit.quality import bookings, identity, inventory, losses, profiles
from nightaudit.warehouse import open_data


def row_disposition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows by disposition, including those silently dropped and those both kept and quarantined."""
    return losses.count_dispositions(open_data(spark, folder))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return referenced hotel and booking ids missing from silver, and whether they were dropped or never received."""
    return losses.summarize_orphans(open_data(spark, folder))


def hotel_loss_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the bookings, revenue, payments and inventory lost for each hotel dropped during cleaning."""
    return losses.measure_hotel_cascade(open_data(spark, folder))


def booking_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicated booking ids with version counts, flagging valid versions superseded by an invalid one."""
    data = open_data(spark, folder)
    return bookings.summarize_duplicates(data.raw(BOOKINGS), data.hotels, data.rules)


def booking_rule_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw bookings that pass, fail or evaluate to null for each validation check."""
    data = open_data(spark, folder)
    return bookings.build_rule_scorecard(data.raw(BOOKINGS), data.hotels, data.rules)


def label_mapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw channel, segment and status to its normalised value, flagging silent fallbacks to the default."""
    return bookings.summarize_label_mappings(open_data(spark, folder).raw(BOOKINGS))


def booking_repair_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the reported monthly bookings and revenue affected by a defaulted status or repaired nights."""
    data = open_data(spark, folder)
    return bookings.measure_repair_impact(data.raw(BOOKINGS), data.hotels, data.rules)


def booking_consistency_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean bookings whose fields are inconsistent with each other or with the hotel record."""
    data = open_data(spark, folder)
    return bookings.find_inconsistencies(data.bookings, data.hotels)


def inventory_duplicate_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the effect of duplicate hotel-day rows on the monthly occupancy rate."""
    return inventory.measure_duplicate_impact(open_data(spark, folder).inventory)


def inventory_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges in which a clean hotel has no valid inventory rows."""
    data = open_data(spark, folder)
    return inventory.find_date_gaps(data.inventory, data.hotels, data.rules.window)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column for nulls, blanks, padding, distinct values and max length."""
    data = open_data(spark, folder)
    return profiles.profile_columns(
        {entity.dataset: data.raw(entity) for entity in ENTITIES}
    )


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each raw table's key cardinality, which indicates how many rows deduplication will remove."""
    return profiles.estimate_key_cardinality(open_data(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys in raw bookings and payments, such as house accounts."""
    return profiles.find_hot_keys(open_data(spark, folder))


def hotel_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster hotel ids that refer to the same property by transitive matching on name and city."""
    return identity.cluster_hotels(open_data(spark, folder).raw(HOTELS))
