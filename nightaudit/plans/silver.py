"""Silver layer: normalise raw rows, deduplicate by key, then validate.

The order matters. Only the top-ranked row per key is validated, so if it is invalid the key is dropped with no
fallback: a stale version of a booking must not reappear because the current version is invalid.

Column expressions are cached because nearly every job uses them and each takes many JVM calls to build.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.predicates import all_of, is_true
from nightaudit.operators.dedupe import first_per_key
from nightaudit.operators.joins import flag_matched, semi_join, anti_join
from nightaudit.plans.entities import Entity
from nightaudit.rules import Rules
from nightaudit.schemas import DATE


def clean_table(
    entity: Entity, raw: DataFrame, parent: DataFrame | None, rules: Rules
) -> DataFrame:
    """Build the entity's clean table, enforcing the foreign key to the clean ``parent`` table if one is given."""
    return filter_valid_rows(
        entity, deduplicate_by_key(entity, normalised(entity, raw)), parent, rules
    )


def normalised(entity: Entity, raw: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Normalise the entity's columns in every raw row and append ``extra_cols``, evaluated on the raw values."""
    return raw.select(*_cleaned_columns(entity), *extra_cols)


def filter_keyed_rows(entity: Entity, df: DataFrame) -> DataFrame:
    """Drop normalised rows with a null or empty key."""
    return df.filter(f"{entity.key} <> ''")


def deduplicate_by_key(
    entity: Entity,
    df: DataFrame,
    *final_tie_breakers: Column,
    hashed: str | None = None,
) -> DataFrame:
    """Keep the first normalised row per key in ``preference`` order. Entities without a key keep all rows.

    If ``hashed`` names a column with a precomputed hash of the key, each output partition is sorted by it.
    """
    if not entity.key:
        return df
    return first_per_key(
        filter_keyed_rows(entity, df),
        [entity.key],
        [*preference(entity), *final_tie_breakers],
        hashed,
    )


def filter_valid_rows(
    entity: Entity, df: DataFrame, parent: DataFrame | None, rules: Rules
) -> DataFrame:
    """Keep normalised rows that pass the entity's checks and have a match in the clean ``parent``, if one is given."""
    passed_df = df.filter(passes_checks(entity, rules))
    return (
        passed_df if parent is None else semi_join(passed_df, parent, entity.parent.key)
    )


def with_validity(
    entity: Entity, df: DataFrame, parent: DataFrame | None, rules: Rules
) -> DataFrame:
    """Add a boolean ``valid`` column marking the normalised rows that ``filter_valid_rows`` would keep."""
    flagged_df = with_parent_flag(entity, df, parent, "valid")
    return flagged_df.withColumn(
        "valid", F.col("valid") & is_true(passes_checks(entity, rules))
    )


def find_missing_parent_keys(
    entity: Entity, df: DataFrame, parent: DataFrame
) -> DataFrame:
    """Return the distinct foreign keys in the normalised rows that are missing from the clean ``parent``."""
    return anti_join(df.select(entity.parent.key).distinct(), parent, entity.parent.key)


def with_parent_flag(
    entity: Entity, df: DataFrame, parent: DataFrame | None, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` to the normalised rows that is false for orphans."""
    return (
        df.withColumn(flag_col, F.lit(True))
        if parent is None
        else flag_matched(df, parent, entity.parent.key, flag_col)
    )


@cache
def passes_checks(entity: Entity, rules: Rules) -> Column:
    """Return a predicate for normalised rows that pass all checks. It is null if any check is null and none is false."""
    return all_of(entity.checks(rules).values())


@cache
def preference(entity: Entity) -> tuple[Column, ...]:
    """Return the deduplication sort order: ``ranked_by`` descending, then other columns ascending, all nulls last.

    Ties are broken by column values only, so the result is deterministic regardless of input order or partitioning.
    """
    return (
        F.desc_nulls_last(entity.ranked_by),
        *map(F.asc_nulls_last, _tie_break_columns(entity)),
    )


@cache
def ranked_row(entity: Entity) -> Column:
    """Pack a normalised row's non-key columns into a struct whose ascending order matches ``preference``.

    Use this where window functions are unavailable, such as in a streaming aggregation. Structs sort nulls first, so
    each value is preceded by an is-null flag to sort them last.
    """
    rank_col = entity.ranked_by
    rank = F.negative(
        F.unix_date(rank_col) if entity.schema[rank_col].dataType == DATE else rank_col
    )
    fields = [F.isnull(rank_col).alias("_unranked"), rank.alias("_rank"), rank_col]
    for name in _tie_break_columns(entity):
        fields += [F.isnull(name).alias(f"_no_{name}"), name]
    return F.struct(*fields)


def unpack_ranked_row(entity: Entity, key: Column, ranked_struct: Column) -> Column:
    """Rebuild a struct of the entity's columns from a key and its ``ranked_row``, or null if ``ranked_struct`` is null."""
    fields = [
        (key if name == entity.key else ranked_struct[name]).alias(name)
        for name in entity.schema.names
    ]
    return F.when(ranked_struct.isNotNull(), F.struct(*fields))


def _tie_break_columns(entity: Entity) -> list[str]:
    return [
        name
        for name in entity.schema.names
        if name not in (entity.key, entity.ranked_by)
    ]


@cache
def _cleaned_columns(entity: Entity) -> tuple[Column, ...]:
    cleaning_exprs = entity.cleaning()
    return tuple(
        cleaning_exprs[name].alias(name) if name in cleaning_exprs else F.col(name)
        for name in entity.schema.names
    )
