"""Identify raw rows to quarantine and build their reject table records."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.json_rows import row_to_json
from nightaudit.functions.predicates import any_of, is_true, is_not_blank
from nightaudit.operators.joins import flag_matched
from nightaudit.plans.entities import Entity
from nightaudit.rules import Rules


def source_table(entity: Entity) -> str:
    return f"bronze.{entity.dataset}"


@cache
def breaks_rules(entity: Entity, rules: Rules) -> Column:
    """Return a non-null predicate for raw rows with a blank key or a rule violation. Foreign keys are not checked."""
    key_violations = [~is_not_blank(entity.key)] if entity.key else []
    return is_true(any_of([*key_violations, *entity.violations(rules)]))


def rejected_rows(
    entity: Entity, raw: DataFrame, parent: DataFrame | None, rules: Rules
) -> DataFrame:
    """Return raw rows that violate a rule or have no match in the clean ``parent``, unchanged and including duplicates."""
    if parent is None:
        return raw.filter(breaks_rules(entity, rules))
    foreign_key = entity.parent.key
    child_df = raw.withColumn("_parent", F.trim(foreign_key))
    flagged_df = flag_matched(
        child_df,
        parent.withColumnRenamed(foreign_key, "_parent"),
        "_parent",
        "_has_parent",
    )
    return flagged_df.filter(~F.col("_has_parent") | breaks_rules(entity, rules)).drop(
        "_parent", "_has_parent"
    )


def reject_records(
    entity: Entity,
    raw: DataFrame,
    parent: DataFrame | None,
    rules: Rules,
    *extra_cols: str,
) -> DataFrame:
    """Build one record per rejected row: ``extra_cols``, layer, source and target tables, reason and the row as JSON."""
    return rejected_rows(entity, raw, parent, rules).select(
        *extra_cols, *_record_columns(entity)
    )


def parse_reject_records(entity: Entity, rejects_df: DataFrame) -> DataFrame:
    """Return the entity's reject records with the JSON payload parsed back into its original columns."""
    entity_rejects_df = rejects_df.filter(F.col("source_table") == source_table(entity))
    parsed_df = entity_rejects_df.withColumn(
        "row_data", F.from_json("row_data", entity.schema)
    )
    return parsed_df.select(
        "layer", "source_table", "target_table", "reason", "row_data.*"
    )


@cache
def _record_columns(entity: Entity) -> tuple[Column, ...]:
    return (
        F.lit("silver").alias("layer"),
        F.lit(source_table(entity)).alias("source_table"),
        F.lit(f"silver.{entity.name}").alias("target_table"),
        F.lit(entity.reject_reason).alias("reason"),
        row_to_json(entity.schema).alias("row_data"),
    )
