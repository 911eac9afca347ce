"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.schemas import BIGINT, TEXT, build_schema
from tests.rows import make_df

DOCUMENTS_SCHEMA = build_schema(
    doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "no\xa0break and\x85next\x1cline \0 ÄÖ İ",
    "\U0001f33f 漢字かな交じり文 \U0001d54f é",
    "same line\n\nsame line\n \nsame line \nsame line",
]
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "kept",
    "fingerprint",
    "rank",
    "hashes",
    "n_words",
    "block",
    "group",
    "draw",
    "match",
    "a.b `c`",
]

_SYLLABLES = "ba ke mi no ru sa te vi lo pu dra fen gol".split()


def prose(seed: int, length: int = 80) -> str:
    """Generate deterministic sentences that mix synthetic words with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in", "with"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    words = [generate_word() for _ in range(length)]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, length, 10)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False), n_chars=len(row[1] or ""))
        for row in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, records).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def write_documents(docs_df: DataFrame, corpus_dir: Path) -> str:
    pq.write_table(
        docs_df.toArrow(), corpus_dir / "documents.parquet", row_group_size=50
    )
    return str(corpus_dir)


def run_sql(sql: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{corpus_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()
