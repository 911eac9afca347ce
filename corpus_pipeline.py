"""Turn raw documents into training tokens: quality filtering, near and substring deduplication, mixing, tokenization.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve their
input columns. See each stage's underlying operator for how it handles nulls, duplicates and empty tables.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.cli.common import create_sized_session
from nightaudit.llm import mixing, pieces, quality, simhash, substrings
from nightaudit.llm.piece_model import PieceModel
from nightaudit.llm.queries import read_table
from nightaudit.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.filter_quality_docs(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text spans that appear in an earlier document, and recompute ``n_chars`` if present."""
    deduped = substrings.remove_repeated_spans(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance documents by source, language and topic using temperature sampling."""
    return mixing.sample(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids``, a token count and a round-trip decoding flag."""
    model = PieceModel.load()
    round_trip = pieces.decode("ids", model).eqNullSafe(F.col("text"))
    encoded = pieces.encode(docs, model)
    return encoded.withColumns(
        {"n_tokens": F.array_size("ids"), "round_trip": round_trip}
    ).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="a folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="a new folder for the encoded documents"
    )
    args = parser.parse_args()
    run(
        create_sized_session(f"{args.data}/documents.parquet"), args.data
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
