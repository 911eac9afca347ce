"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), finds a factor for each category of each
dimension. A document's sampling probability is the product of its categories' factors, capped at 1. The fit needs only
the token count of each cell (combination of categories). Small cell tables are raked in memory and large ones in
Spark, with the same result, so the number of sources is unbounded. Documents are shuffled only when a factor table is
too large to broadcast.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.columns import (
    expand_struct,
    let,
    literal_table,
    pack_row,
    unpack_row,
    split_words,
)
from nightaudit.operators.joins import lookup_join
from nightaudit.sources.scratch import (
    materialize_to_folder,
    materialize,
    create_scratch_folder,
)

# The target share of each value. The None key covers null and all unlisted values.
Shares = Mapping[str | None, float]
Cell = tuple[str | None, ...]

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7
# Conflicting targets make the factors diverge, so raking stops at these bounds.
_LEAST_FACTOR, _GREATEST_FACTOR = 1e-60, 1e60


@dataclass(frozen=True)
class TemperedShares:
    """Targets derived from the corpus by raising each value's token share to ``power``, which upweights rare values.

    Every value, including null, gets its own share.
    """

    power: float = 0.7


@dataclass(frozen=True)
class Mixture:
    """Targets for each dimension and the ``fraction`` of corpus tokens to sample. Shares need not sum to 1.

    Each dimension is a document column, except that ``topic`` is derived by ``lexical_topic`` unless ``topics`` is
    None. Token counts come from the column named by ``token_counts`` and default to word counts. Up to
    ``cells_in_memory`` cells are raked in memory, which avoids a Spark job per step and does not change the result.
    """

    targets: Mapping[str, Shares | TemperedShares] = field(
        default_factory=lambda: {
            "source": TemperedShares(),
            "lang": TemperedShares(),
            "topic": TemperedShares(),
        }
    )
    fraction: float = 0.6
    topics: int | None = 8
    token_counts: str | None = None
    seed: int = 42
    cells_in_memory: int = 100_000


def calibrate(
    docs: DataFrame, mixture: Mixture = Mixture(), keep: Sequence[str] | None = None
) -> DataFrame:
    """Return each row with its dimensions, ``n_tokens``, sampling ``probability`` and ``sampled`` flag.

    Sampling is without replacement. A category with too few tokens for its share is included in full, and the
    shortfall is redistributed proportionally. A category missing from the targets is never sampled unless None has a
    share. Conflicting targets are met as closely as raking allows, with the best fit on the last dimension.

    A document with null or empty text has no tokens. It is sampled at the same rate as others in its categories, or
    never if one of those categories has no tokens at all. Sampling uses a hash of ``doc_id``, text and seed, so it is
    deterministic across retries, handles null ids and treats duplicate rows identically. Empty input returns no rows.
    """
    with_dimensions = materialize(_extract_dimensions(docs, mixture, keep))
    return unpack_row(
        _with_sample_flags(with_dimensions, mixture),
        *mixture.targets,
        "n_tokens",
        "probability",
        "sampled",
    )


def sample(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the rows that ``calibrate`` flags as sampled. The texts are read twice to avoid materializing them."""
    return (
        _with_sample_flags(_extract_dimensions(docs, mixture), mixture)
        .filter("sampled")
        .select("row.*")
    )


def lexical_topic(tokens: Column, num_topics: int) -> Column:
    """Derive a pseudo-topic for unlabelled corpora: the MinHash of the long words, modulo ``num_topics``.

    Texts that share more vocabulary are more likely to get the same topic. A text without long words gets null.
    """
    hashes = F.transform(
        tokens, lambda word: F.when(F.octet_length(word) > 6, F.xxhash64(word))
    )
    return F.pmod(F.array_min(hashes), F.lit(num_topics))


def rake(
    cells: Mapping[Cell, int],
    targets: Sequence[Shares],
    budget: float,
    max_iterations: int = _MAX_ITERATIONS,
    tolerance: float = _TOLERANCE,
) -> list[dict[str | None, float]]:
    """Fit each dimension's category factors so that expected token counts match the target shares of the budget."""
    cells = {
        cell: tokens
        for cell, tokens in cells.items()
        if tokens and all(map(_get_share, targets, cell))
    }
    if not cells:
        return [{} for _ in targets]
    quotas = [
        _allocate_quotas(_compute_marginal(cells, axis), shares, budget)
        for axis, shares in enumerate(targets)
    ]
    index_maps = [{value: idx for idx, value in enumerate(quota)} for quota in quotas]
    category_indices = [
        np.array([index_map[cell[axis]] for cell in cells])
        for axis, index_map in enumerate(index_maps)
    ]
    target_marginals = [np.fromiter(quota.values(), float) for quota in quotas]
    factors = [np.ones(len(quota)) for quota in quotas]
    weights = np.ones(len(cells))
    expected = tokens = np.fromiter(cells.values(), float)
    for _ in range(max_iterations):
        previous = expected
        for indices, quota, factor in zip(
            category_indices, target_marginals, factors, strict=True
        ):
            marginal = np.bincount(indices, expected)
            adjustments = np.divide(
                quota, marginal, out=np.ones(len(quota)), where=marginal > 0
            )
            factor *= adjustments
            weights *= adjustments[indices]
            expected = tokens * np.minimum(weights, 1)
        diverged = any(
            factor.min() <= _LEAST_FACTOR or factor.max() >= _GREATEST_FACTOR
            for factor in factors
        )
        if (
            diverged
            or math.sqrt(np.square(previous - expected).sum()) <= tolerance * budget
        ):
            break
    return [
        dict(zip(quota, factor.tolist(), strict=True))
        for quota, factor in zip(quotas, factors, strict=True)
    ]


def _extract_dimensions(
    docs: DataFrame, mixture: Mixture, keep: Sequence[str] | None = None
) -> DataFrame:
    def build_sampling_fields(tokens: Column) -> Column:
        values = {name: F.col(name) for name in mixture.targets}
        if mixture.topics and "topic" in values:
            values["topic"] = lexical_topic(tokens, mixture.topics)
        token_count = (
            F.greatest(mixture.token_counts, F.lit(0))
            if mixture.token_counts
            else F.size(tokens)
        )
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(mixture.seed)), 11)
            / 2**53
        )
        labels = (value.cast("string").alias(name) for name, value in values.items())
        return F.struct(
            *labels,
            token_count.cast("long").alias("n_tokens"),
            uniform_draw.alias("draw"),
        )

    return docs.select(
        pack_row(docs, keep), expand_struct(let(split_words(), build_sampling_fields))
    )


def _with_sample_flags(df: DataFrame, mixture: Mixture) -> DataFrame:
    targets = {
        f"_category{axis}": target
        for axis, target in enumerate(mixture.targets.values())
    }
    categories = (
        _category_key(name, target) for name, target in mixture.targets.items()
    )
    rows = df.withColumns(dict(zip(targets, categories, strict=True)))
    cells = materialize(
        rows.groupBy(*targets)
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    fit = (
        _rake_in_memory
        if cells.count() <= mixture.cells_in_memory
        else _rake_distributed
    )
    for key, factors in zip(
        targets, fit(cells, targets, mixture.fraction), strict=True
    ):
        rows = lookup_join(rows, factors, key)
    probability = F.least(
        math.prod(F.coalesce(f"{key}_factor", F.lit(0.0)) for key in targets),
        F.lit(1.0),
    )
    return rows.withColumn("probability", probability).withColumn(
        "sampled", F.expr("draw < probability")
    )


def _category_key(dimension: str, target: Shares | TemperedShares) -> Column:
    """Encode a dimension column like ``_encode_join_key``. Values without their own target share are treated as null."""
    value = F.col(dimension)
    if not isinstance(target, TemperedShares):
        value = F.when(
            value.isin([category for category in target if category is not None]), value
        )
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


def _encode_join_key(value: str | None) -> str:
    """Encode a value as a null-safe join key that distinguishes null from the empty string."""
    return "" if value is None else f"={value}"


def _rake_in_memory(
    cells: DataFrame, targets: Mapping[str, Shares | TemperedShares], fraction: float
) -> list[DataFrame]:
    """Collect and rake the cells, returning a table of categories and their ``<key>_factor`` for each key column."""
    totals = {tuple(cell): tokens for *cell, tokens in sorted(cells.collect())}
    shares = [
        (
            {
                value: tokens**target.power
                for value, tokens in _compute_marginal(totals, axis).items()
            }
            if isinstance(target, TemperedShares)
            else {_encode_join_key(value): share for value, share in target.items()}
        )
        for axis, target in enumerate(targets.values())
    ]
    factors = rake(totals, shares, fraction * sum(totals.values()))
    return [
        _build_broadcast_lookup(cells, key, f"{key}_factor", factor_map)
        for key, factor_map in zip(targets, factors, strict=True)
    ]


def _rake_distributed(
    cells: DataFrame, targets: Mapping[str, Shares | TemperedShares], fraction: float
) -> list[DataFrame]:
    """Compute the same factor tables as ``_rake_in_memory`` in Spark.

    Each step of ``rake`` runs as an aggregation and a join. Only scalar aggregates are collected.
    """
    budget = fraction * cells.agg(F.sum("tokens")).first()[0]
    factor_cols = {key: f"{key}_factor" for key in targets}
    expected = F.col("tokens") * F.least(
        math.prod(map(F.col, factor_cols.values())), F.lit(1.0)
    )
    min_factor, max_factor = (
        func(F.lit(1.0), *factor_cols.values()) for func in (F.least, F.greatest)
    )
    diverged = (F.min(min_factor) <= _LEAST_FACTOR) | (
        F.max(max_factor) >= _GREATEST_FACTOR
    )
    converged = F.sqrt(F.sum((F.col("before") - expected) ** 2)) <= _TOLERANCE * budget

    unweighted = _with_quotas(cells, targets, budget).withColumns(
        dict.fromkeys(factor_cols.values(), F.lit(1.0))
    )
    folder = create_scratch_folder(cells.sparkSession, "cells")
    cells = materialize_to_folder(unweighted, folder)
    for _ in range(_MAX_ITERATIONS):
        cells = cells.withColumn("before", expected)
        for key, factor_col in factor_cols.items():
            adjustment = F.coalesce(
                F.try_divide(F.max(f"{key}_quota"), F.sum(expected)), F.lit(1.0)
            )
            with_adjustment = lookup_join(
                cells, cells.groupBy(key).agg(adjustment.alias("step")), key
            )
            previous_folder = folder
            folder = create_scratch_folder(cells.sparkSession, "cells")
            cells = materialize_to_folder(
                with_adjustment.withColumn(
                    factor_col, F.col(factor_col) * F.col("step")
                ).drop("step"),
                folder,
            )
            previous_folder.discard()
        if cells.agg(F.coalesce(diverged | converged, F.lit(True))).first()[0]:
            break
    return [
        materialize(cells.groupBy(key).agg(F.max(factor_col).alias(factor_col)))
        for key, factor_col in factor_cols.items()
    ]


def _with_quotas(
    cells: DataFrame, targets: Mapping[str, Shares | TemperedShares], budget: float
) -> DataFrame:
    """Filter to cells with a positive share in every dimension and add a ``<key>_quota`` column per dimension."""
    eligible_cells = cells
    for key, target in targets.items():
        if isinstance(target, TemperedShares):
            shares = cells.groupBy(key).agg(
                (F.sum("tokens") ** target.power).alias(f"{key}_share")
            )
        else:
            shares = _build_broadcast_lookup(
                cells,
                key,
                f"{key}_share",
                {_encode_join_key(value): share for value, share in target.items()},
            )
        eligible_cells = materialize(
            lookup_join(
                eligible_cells, shares.filter(f"{key}_share > 0"), key, how="inner"
            )
        )
    cells = eligible_cells
    for key in targets:
        totals = F.sum("tokens").alias("available"), F.max(f"{key}_share").alias(
            "share"
        )
        marginal = materialize(eligible_cells.groupBy(key).agg(*totals))
        quota = F.least(
            "available", F.col("share") * _solve_tokens_per_share(marginal, budget)
        )
        cells = lookup_join(
            cells, marginal.select(key, quota.alias(f"{key}_quota")), key
        ).drop(f"{key}_share")
    return cells


def _solve_tokens_per_share(marginal: DataFrame, budget: float) -> float:
    """Find the tokens-per-share rate that reproduces ``_allocate_quotas``.

    The rate is raised to cover the shortfall from exhausted categories until no more become exhausted.
    """
    rate = 0.0
    while True:
        is_exhausted = F.col("available") <= F.col("share") * rate
        totals = F.sum(F.when(is_exhausted, F.col("available")).otherwise(0)), F.sum(
            F.when(~is_exhausted, F.col("share"))
        )
        allocated, remaining_shares = marginal.agg(*totals).first()
        if not remaining_shares or (budget - allocated) / remaining_shares <= rate:
            return rate
        rate = (budget - allocated) / remaining_shares


def _build_broadcast_lookup(
    df: DataFrame, key_col: str, value_col: str, mapping: Mapping[str, float]
) -> DataFrame:
    records = (
        {key_col: key, value_col: float(value)} for key, value in mapping.items()
    )
    return F.broadcast(
        literal_table(df.sparkSession, records, f"{key_col} string, {value_col} double")
    )


def _get_share(shares: Shares, value: str | None) -> float:
    return shares.get(value, 0)


def _compute_marginal(cells: Mapping[Cell, float], axis: int) -> Counter:
    marginal = Counter()
    for cell, tokens in cells.items():
        marginal[cell[axis]] += tokens
    return marginal


def _allocate_quotas(
    available: Mapping[str | None, float], shares: Shares, budget: float
) -> dict[str | None, float]:
    """Allocate the budget by share, most constrained category first, so any shortfall is redistributed to the rest."""
    quotas = {}
    sorted_categories = sorted(
        available, key=lambda value: available[value] / shares[value]
    )
    remaining_shares = [
        *accumulate(shares[value] for value in reversed(sorted_categories))
    ]
    for value in sorted_categories:
        quotas[value] = min(
            available[value], budget * shares[value] / remaining_shares.pop()
        )
        budget -= quotas[value]
    return quotas
