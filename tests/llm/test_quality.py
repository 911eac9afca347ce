from __future__ import annotations

import random

import pytest

from nightaudit.llm import quality, queries
from nightaudit.llm.quality import AGAINST, FOR, LabelModel, LabelingRule
from nightaudit.llm.statements import QUALITY_COUNTS_SQL
from nightaudit.schemas import BOOLEAN, build_schema
from tests.llm.corpus import prose, run_sql, with_conflicting_columns
from tests.oracle import assert_tables_equal
from tests.rows import to_row_multiset, make_df


def test_counts_match_reference_sql(spark, odd_corpus):
    verdicts_df = queries.quality_verdicts(spark, odd_corpus)
    assert_tables_equal(
        verdicts_df.drop("kept", "quality"), run_sql(QUALITY_COUNTS_SQL, odd_corpus)
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_verdicts_match_unseen_ground_truth_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    labels_df = queries.read_table(spark, corpus_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    confusion = to_row_multiset(
        queries.quality_verdicts(spark, corpus_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id"),
        "good",
        "kept",
    )
    assert set(confusion) == {(True, True), (False, False)}


def test_label_model_recovers_rule_accuracies_and_beats_unanimous_baseline(spark):
    rng = random.Random(3)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.85, "d": 0.8, "e": 0.6}

    def simulate_votes(label):
        return {
            name: label == (rng.random() < accuracy)
            for name, accuracy in accuracies.items()
            if rng.random() < 0.9
        }

    rows = [
        simulate_votes(label) | {"good": label}
        for label in rng.choices([True, False], [7, 3], k=6000)
    ]
    votes_df = make_df(
        spark, build_schema(**dict.fromkeys([*accuracies, "good"], BOOLEAN)), rows
    )
    model = LabelModel.fit(
        votes_df,
        [LabelingRule(name, bad=f"NOT {name}", good=name) for name in accuracies],
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    estimates = [
        vote_probs[FOR] / (vote_probs[FOR] + vote_probs[AGAINST])
        for vote_probs in model.if_good
    ]
    assert estimates == pytest.approx(list(accuracies.values()), abs=0.03)
    n_baseline_correct = sum(
        row["good"] == all(row.get(name, True) for name in accuracies) for row in rows
    )
    assert (
        votes_df.filter((model.posterior() >= 0.5) == votes_df.good).count()
        > 0.96 * len(rows)
        > n_baseline_correct
    )


def test_filter_tolerates_one_failed_rule_but_drops_low_quality_docs(docs):
    # Synthetic low-quality documents.
    low_quality_texts = [prose(seed).replace(" ", " | ") for seed in range(6)] + [
        prose(9).upper().replace(" ", "!! ")
    ] * 3
    repeated_lines_text = prose(50) + "\nOh yes\nOh yes\nOh yes\nOh yes"
    good_texts = [*map(prose, range(40)), repeated_lines_text]
    docs_df = with_conflicting_columns(
        docs(
            [
                *enumerate([*good_texts, *low_quality_texts, None, ""]),
                (0, good_texts[0]),
                (None, good_texts[1]),
            ]
        )
    )
    filtered_df = quality.filter_quality_docs(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_row_multiset(filtered_df) == to_row_multiset(
        docs_df.filter(docs_df.text.isin(good_texts))
    )


def test_counts_very_long_texts_without_truncation(docs):
    long_text = prose(1, 100_000)
    docs_df = docs(
        [
            (1, f"{long_text} {' '.join(long_text.split()[:9])}"),
            (2, "a " * 50_000),
            (3, "x" * 1_000_000),
        ]
    )
    verdicts_df = quality.judge(with_conflicting_columns(docs_df))
    expected = {(1, 100_009, 18, True), (2, 50_000, 50_000, False), (3, 1, 0, False)}
    assert (
        set(to_row_multiset(verdicts_df, "doc_id", "n_words", "n_repeat_words", "kept"))
        == expected
    )


def test_handles_empty_input(docs):
    assert quality.judge(docs([])).isEmpty()
