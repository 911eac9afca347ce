from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from nightaudit.llm import licenses, merkle, mixing, quality, urls
from nightaudit.llm.__main__ import main
from nightaudit.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
    write_documents,
)
from tests.rows import to_row_multiset


def test_each_stage_processes_previous_stage_output(spark, docs):
    passage = prose(100, 60)
    long_text = prose(101, 30_000)
    clean_texts = {doc_id: prose(doc_id) for doc_id in range(40)} | {
        40: long_text,
        41: f"{prose(41)} {passage}",
    }
    # Synthetic low-quality documents.
    low_quality_texts = {
        50 + i: prose(i).replace(" ", "### ") for i in range(5)
    } | dict(enumerate(EDGE_CASE_TEXTS, 60))
    duplicate_texts = {
        42: f"{passage}\n{prose(42)}",
        43: clean_texts[0],
        44: f"{long_text} Again.",
    }
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}")
        for doc_id, text in (clean_texts | low_quality_texts | duplicate_texts).items()
    ]
    stage_dfs = [with_conflicting_columns(docs([*rows, rows[1], (None, prose(45))]))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    input_df, filtered_df, deduped_df, span_deduped_df, sampled_df, encoded_df = (
        stage_dfs
    )

    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    assert set(to_row_multiset(filtered_df, "doc_id")) == {
        (doc_id,) for doc_id in [*clean_texts, *duplicate_texts, None]
    }
    assert to_row_multiset(deduped_df, "doc_id") == {
        (doc_id,): 1 for doc_id in [*clean_texts, 42, None]
    }
    expected = clean_texts | {42: prose(42), None: prose(45)}
    assert to_row_multiset(span_deduped_df, "doc_id", "text", "n_chars") == {
        (doc_id, text, len(text)): 1 for doc_id, text in expected.items()
    }
    assert 0 < sampled_df.count() and to_row_multiset(sampled_df) <= to_row_multiset(
        span_deduped_df
    )
    assert to_row_multiset(
        encoded_df.where("round_trip AND n_tokens > 0"), "doc_id", "source"
    ) == to_row_multiset(sampled_df, "doc_id", "source")


@pytest.mark.parametrize("size", [0, 60])
def test_end_to_end_run_samples_and_encodes(spark, docs, tmp_path, size):
    corpus_dir = write_documents(
        docs((doc_id, prose(doc_id), "en", "web") for doc_id in range(size)), tmp_path
    )
    assert (
        0.4 * size
        <= corpus_pipeline.run(spark, corpus_dir).where("round_trip").count()
        <= 0.8 * size
    )


def test_cli_runs_operator(spark, docs, tmp_path):
    corpus_dir = write_documents(docs([(1, prose(1)), (2, "short")]), tmp_path)
    main(["quality_verdicts", "--data", corpus_dir, "--out", f"{corpus_dir}/out"])
    assert to_row_multiset(
        spark.read.parquet(f"{corpus_dir}/out"), "doc_id", "kept"
    ) == {(1, True): 1, (2, False): 1}


@pytest.mark.parametrize(
    "operator",
    [
        quality.judge,
        mixing.calibrate,
        merkle.fingerprints,
        licenses.scan,
        lambda df: urls.classify_urls(
            df, urls.UrlModel.fit(df, urls.BoostingConfig(trees=1))
        ),
    ],
)
def test_jvm_only_operators_run_no_python_on_executors(
    docs, operator, monkeypatch, capsys
):
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or original_parquet(writer, path),
    )
    extra_cols = [
        "source AS repository",
        "text AS path",
        "text AS url",
        "doc_id = 1 AS blocked",
    ]
    operator(docs([(1, "a"), (2, "b")]).selectExpr("*", *extra_cols)).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
