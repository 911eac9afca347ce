from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from nightaudit.llm import mixing, queries
from nightaudit.llm.mixing import Mixture, TemperedShares
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.rows import to_row_multiset


def sum_tokens_by(rows, dimension, weight_col=None):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * (row[weight_col] if weight_col else 1)
    return dict(totals)


def test_raking_matches_marginals_and_preserves_odds_ratio():
    cells = {("a", "x"): 900, ("a", "y"): 100, ("b", "x"): 400, ("b", "y"): 600}
    row_factors, col_factors = mixing.rake(
        cells, [{"a": 1, "b": 1}, {"x": 1, "y": 1}], budget=200
    )
    weighted_tokens = [
        tokens * row_factors[row_key] * col_factors[col_key]
        for (row_key, col_key), tokens in cells.items()
    ]
    diagonal = 100 / (1 + 1 / math.sqrt(900 * 600 / (100 * 400)))
    assert weighted_tokens == pytest.approx(
        [diagonal, 100 - diagonal, 100 - diagonal, diagonal], rel=1e-4
    )


def test_conflicting_targets_yield_finite_factors():
    row_factors, col_factors = mixing.rake(
        {("a", "x"): 100, ("b", "y"): 100},
        [{"a": 99, "b": 1}, {"x": 1, "y": 99}],
        budget=50,
    )
    assert [
        100 * row_factors["a"] * col_factors["x"],
        100 * row_factors["b"] * col_factors["y"],
    ] == pytest.approx([0.5, 49.5])


def test_sample_meets_target_shares_with_skewed_sources(docs):
    rng = random.Random(5)
    sources = rng.choices(
        ["hot", "books", "rare", "spam", "blog", None], [60, 20, 1, 4, 10, 5], k=12_000
    )
    docs_df = docs(
        (
            doc_id,
            "w " * rng.randint(5, 15),
            "en" if rng.random() < (0.8 if source == "hot" else 0.4) else "de",
            source,
        )
        for doc_id, source in enumerate(sources)
    )
    targets = {
        "source": {"hot": 2, "books": 1, "rare": 1, "spam": 0, None: 1},
        "lang": {"en": 0.5, "de": 0.5},
    }
    rows = mixing.calibrate(docs_df, Mixture(targets, fraction=0.3)).collect()
    budget = 0.3 * sum(row.n_tokens for row in rows)
    rare_tokens = sum_tokens_by(rows, "source")["rare"]
    tokens_per_share = (budget - rare_tokens) / 4
    expected = {
        "hot": 2 * tokens_per_share,
        "books": tokens_per_share,
        "rare": rare_tokens,
        "spam": 0,
    }
    for weight_col, tolerance in (("probability", 1e-3), ("sampled", 0.1)):
        actual = sum_tokens_by(rows, "source", weight_col)
        assert actual.pop("blog") + actual.pop(None) == pytest.approx(
            tokens_per_share, rel=tolerance
        )
        assert actual == pytest.approx(expected, rel=tolerance)
        assert sum_tokens_by(rows, "lang", weight_col) == pytest.approx(
            {"en": budget / 2, "de": budget / 2}, rel=tolerance
        )


def test_meets_tempered_targets_in_all_three_dimensions(spark, data_dir):
    rows = queries.mixture_draws(spark, str(data_dir / "sf0.01")).collect()
    budget = Mixture().fraction * sum(row.n_tokens for row in rows)
    for dimension in ("source", "lang", "topic"):
        shares = {
            value: tokens ** TemperedShares().power
            for value, tokens in sum_tokens_by(rows, dimension).items()
        }
        expected = {
            value: budget * share / sum(shares.values())
            for value, share in shares.items()
        }
        assert sum_tokens_by(rows, dimension, "probability") == pytest.approx(
            expected, abs=budget / 500
        )


def test_many_equal_sized_sources_get_equal_probabilities(docs):
    calibrated_df = mixing.calibrate(
        docs((i, "one two three", "en", f"s{i}") for i in range(1000))
    )
    assert [row.probability for row in calibrated_df.collect()] == pytest.approx(
        [0.6] * 1000
    )


@pytest.mark.parametrize(
    "settings", [{}, {"cells_in_memory": 0}], ids=["in_memory", "as_table"]
)
def test_each_of_many_sources_gets_its_tempered_share(docs, settings):
    sizes = {None: 7, "": 30} | {f"s{i}": 1 + i % 50 for i in range(500)}
    docs_df = docs(
        (doc_id, "w " * size, "en", source)
        for doc_id, (source, size) in enumerate(sizes.items())
    )
    rows = mixing.calibrate(
        docs_df, Mixture({"source": TemperedShares()}, fraction=0.3, **settings)
    ).collect()
    scale = 0.3 * sum(sizes.values()) / sum(size**0.7 for size in sizes.values())
    expected = {source: scale * size**0.7 for source, size in sizes.items()}
    assert sum_tokens_by(rows, "source", "probability") == pytest.approx(expected)


def test_distributed_raking_matches_in_memory_raking(docs):
    rng = random.Random(8)
    sources = rng.choices(["hot", "books", "blog", None], [60, 20, 10, 10], k=2000)
    common_rows = [
        (doc_id, "w " * 10, rng.choice(["en", "de", "fr", "xx", None]), source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = docs([*common_rows, (-1, "w", "en", "rare"), (-2, "", "en", "silent")])
    mixture = Mixture(
        {"source": TemperedShares(), "lang": {"en": 2, "de": 1, "xx": 0, None: 2}},
        fraction=0.2,
    )
    in_memory_probs, distributed_probs = (
        dict(
            mixing.calibrate(docs_df, config).select("doc_id", "probability").collect()
        )
        for config in (mixture, replace(mixture, cells_in_memory=0))
    )
    assert distributed_probs == pytest.approx(in_memory_probs, rel=1e-9)
    assert (distributed_probs[-1], distributed_probs[-2]) == pytest.approx(
        (1, 0), abs=1e-4
    )


def test_sampling_edge_case_rows_is_independent_of_partitioning(docs):
    texts = [*EDGE_CASE_TEXTS, prose(0, 100_000), *map(prose, range(50))]
    docs_df = with_conflicting_columns(
        docs([(i or None, text, None, f"s{i}") for i, text in enumerate(texts)] * 2)
    )
    mixture = Mixture(
        dict.fromkeys(["source", "lang", "topic"], TemperedShares(power=1)),
        fraction=0.5,
    )
    sample = to_row_multiset(mixing.sample(docs_df, mixture))
    assert (
        10 < len(sample) < 50
        and sample <= to_row_multiset(docs_df)
        and set(sample.values()) == {2}
    )
    assert to_row_multiset(mixing.sample(docs_df.repartition(5), mixture)) == sample


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_from_input_without_tokens(docs, texts):
    assert to_row_multiset(
        mixing.calibrate(docs(enumerate(texts))), "sampled"
    ) == Counter([(False,)] * len(texts))
