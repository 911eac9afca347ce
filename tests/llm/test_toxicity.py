"""Tests for the toxicity classifier. All toxic terms are synthetic."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightaudit.llm import queries, toxicity
from nightaudit.llm.toxicity import ToxicityConfig, ToxicityModel
from nightaudit.schemas import BIGINT, INT, build_schema
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
    write_documents,
)
from tests.rows import to_row_multiset, make_df

TOXICITY_LABELS = {doc_id: int(doc_id % 4 == 0) for doc_id in range(240)}
TEXTS = {
    doc_id: prose(doc_id) + " you zorquax whuj" * toxic
    for doc_id, toxic in TOXICITY_LABELS.items()
}


@pytest.fixture
def labels(spark):
    schema = build_schema(doc_id=BIGINT, toxic=INT)
    return lambda rows: make_df(
        spark, schema, [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows]
    )


def test_classifies_held_out_documents_without_label_leakage(spark, docs, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in TOXICITY_LABELS
    }
    corrupted_labels = [
        toxic ^ held_out[doc_id] for doc_id, toxic in TOXICITY_LABELS.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(TOXICITY_LABELS), "toxic": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    scores_df = queries.toxicity_scores(
        spark, write_documents(docs(TEXTS.items()), tmp_path)
    )
    expected = Counter(
        (doc_id, held_out[doc_id], toxic) for doc_id, toxic in TOXICITY_LABELS.items()
    )
    assert to_row_multiset(scores_df, "doc_id", "held_out", "predicted") == expected


def test_recall_and_false_positive_rate_on_held_out_split(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    confusion = to_row_multiset(
        held_out_df.join(queries.read_table(spark, corpus_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion[1, 1] > 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] < 0.01 * confusion[0, 0]
    )


def test_log_ratios_match_naive_bayes_and_texts_are_scored_without_truncation(
    docs, labels
):
    labels_df = labels([*TOXICITY_LABELS.items(), (0, 0), (None, 1), (1, None)])
    model = ToxicityModel.fit(docs([*TEXTS.items(), (None, "a")]), labels_df)
    counts = [Counter(), Counter()]
    for doc_id, text in TEXTS.items():
        counts[TOXICITY_LABELS[doc_id]].update(
            set(np.concatenate([*ToxicityConfig().ngrams(text)]).tolist())
        )
    toxic_share = counts[1].total() / (counts[0].total() + counts[1].total())
    expected_ratios = [
        math.log(
            (counts[1][key] + toxic_share)
            / counts[1].total()
            / (counts[0][key] + 1 - toxic_share)
            * counts[0].total()
        )
        for key in model.features.hashes
    ]
    assert expected_ratios and model.features.ratios.tolist() == pytest.approx(
        expected_ratios
    )

    long_text = prose(999, 100_000)
    expected_labels = dict.fromkeys([*EDGE_CASE_TEXTS, long_text], 0) | {
        f"{long_text} You\nZORQUAX whujs": 1
    }
    scores_df = toxicity.score(
        with_conflicting_columns(docs([(None, text) for text in expected_labels] * 2)),
        model,
    )
    assert to_row_multiset(
        scores_df.filter("score BETWEEN 0 AND 1"), "text", "predicted"
    ) == dict.fromkeys(expected_labels.items(), 2)


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1), (3, 1)], 0.75)]
)
def test_scores_are_constant_when_a_class_is_missing(docs, labels, marks, expected):
    docs_df = docs([(1, "some words"), (2, "other words"), (3, None)])
    model = ToxicityModel.fit(docs_df, labels(marks))
    assert [
        row.score for row in toxicity.score(docs_df, model).collect()
    ] == pytest.approx([expected] * 3)
    assert toxicity.score(docs([]), model).isEmpty()
