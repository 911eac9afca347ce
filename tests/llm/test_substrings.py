from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from nightaudit.llm import queries, substrings
from nightaudit.llm.statements import SUBSTRING_REMOVALS_SQL
from tests.llm.corpus import prose, run_sql, with_conflicting_columns
from tests.oracle import assert_tables_equal
from tests.rows import to_row_multiset


def test_removals_match_reference_sql(spark, odd_corpus):
    removals = queries.substring_removals(spark, odd_corpus).drop("spans").toArrow()
    assert sum(removals["n_removed"].to_pylist()) > 1000
    assert_tables_equal(removals, run_sql(SUBSTRING_REMOVALS_SQL, odd_corpus))


@pytest.mark.parametrize("length", [0, 2, 3, 9])
def test_rolling_hashes_match_polynomial_hash_of_each_window(length):
    tokens = [random.Random(seed).getrandbits(64) for seed in range(length)]
    base = 1_000_003
    expected = [
        (a * base**2 + b * base + c) % 2**64
        for a, b, c in zip(tokens, tokens[1:], tokens[2:], strict=False)
    ]
    assert (
        substrings.compute_rolling_hashes(np.array(tokens, np.uint64), 3, base).tolist()
        == expected
    )


@pytest.mark.parametrize("block_bytes", [150, substrings.BLOCK_BYTES])
def test_spans_match_brute_force_maximal_intervals(docs, block_bytes):
    rng = random.Random(8)
    seen = set()
    expected = Counter()
    texts = [
        rng.choices("abcde", k=rng.randint(0, 30)) + list("hot passage") * (i % 3 == 0)
        for i in range(90)
    ]
    texts = [" ".join(words).split() for words in texts]
    for doc_id, words in enumerate(texts):
        windows = [tuple(words[i : i + 4]) for i in range(len(words) - 3)]
        removed_indices = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(4)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected[
            doc_id,
            len(removed_indices),
            tuple((run[0], run[-1] + 1) for run in runs),
            kept_text,
        ] += 1
        seen.update(windows)
    rows = substrings.find_repeated_spans(
        docs(enumerate(map(" ".join, texts))), 4, block_bytes=block_bytes
    ).collect()
    assert (
        Counter(
            (row.doc_id, row.n_removed, tuple(map(tuple, row.spans)), row.kept_text)
            for row in rows
        )
        == expected
    )


def test_preserves_whitespace_and_ignores_matches_with_equal_or_null_ids(docs):
    input_rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (None, "x y z"),
        (2, " x\ty  z\na\nb c\n\nend\n"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        docs([*input_rows, (4, "q q q q q"), (5, "a  b c ")])
    )
    deduped_df = substrings.remove_repeated_spans(docs_df, window=3)
    assert deduped_df.columns == docs_df.columns
    expected = [
        *input_rows[:4],
        (2, " x\ty  z\nend\n"),
        (3, None),
        (4, "q q q q q"),
        (5, ""),
    ]
    assert to_row_multiset(deduped_df, "doc_id", "text", "hashes") == Counter(
        (*row, "mine") for row in expected
    )


def test_detects_repeated_passage_at_end_of_very_long_text(docs):
    passage = prose(1, 60)
    spans_df = substrings.find_repeated_spans(
        docs(
            [(2, f"{prose(2, 200_000)} {passage}"), (1, passage), (3, "x" * 1_000_000)]
        )
    )
    assert set(to_row_multiset(spans_df, "doc_id", "n_words", "n_removed")) == {
        (1, 60, 0),
        (2, 200_060, 60),
        (3, 1, 0),
    }


def test_handles_empty_input(docs):
    assert substrings.find_repeated_spans(docs([])).isEmpty()
