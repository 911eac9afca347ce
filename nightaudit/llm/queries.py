"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and ``pages``
(page_id, url), each stored as ``<name>.parquet``. Every query scans full tables and returns one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.llm import (
    mixing,
    pieces,
    quality,
    sharding,
    simhash,
    substrings,
    toxicity,
    urls,
)
from nightaudit.llm.columns import text_or_empty, split_words
from nightaudit.llm.piece_model import PieceModel
from nightaudit.llm.urls import UrlRule
from nightaudit.sources.scratch import materialize

NUM_SHARDS = 8
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = PieceModel.load()
    encoded_df = pieces.encode(
        read_table(spark, folder).select("doc_id", "text"), model
    )
    round_trip = pieces.decode("ids", model).eqNullSafe(F.col("text"))
    return encoded_df.select(
        "doc_id",
        "ids",
        F.array_size("ids").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, filter decision and posterior probability of being good."""
    scored_df = quality.judge(read_table(spark, folder), keep=["doc_id"])
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to a tree model trained on rule-labeled URLs."""
    pages_df = read_table(spark, folder, "pages")
    model = urls.UrlModel.fit(urls.label_by_rules(pages_df, URL_RULES))
    return urls.classify_urls(pages_df, model, URL_RULES, keep=["page_id"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, folder)
    model = toxicity.ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").filter(~_is_holdout())
    )
    scored_df = toxicity.score(docs, model, keep=["doc_id"])
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    text = text_or_empty()
    metadata_columns = [
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ]
    metadata_df = materialize(
        read_table(spark, folder).select("doc_id", *metadata_columns)
    )
    columns = ["doc_id", "size", "text_crc32"]
    assigned_df = sharding.assign_shards(
        metadata_df,
        NUM_SHARDS,
        F.col("digest"),
        F.col("size"),
        F.col("doc_id"),
        keep=columns,
    )
    return assigned_df.selectExpr(
        *columns, "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    clustered_df = simhash.find_near_duplicates(
        read_table(spark, folder), keep=["doc_id"]
    )
    return clustered_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def substring_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans each document repeats from earlier ones, their word count and a hash of the remaining words."""
    deduped_df = substrings.find_repeated_spans(
        read_table(spark, folder), keep=["doc_id"]
    )
    digest = F.sha2(F.array_join(split_words("kept_text"), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "spans"
    )


def mixture_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability and draw for temperature-scaled source, language and topic shares."""
    return mixing.calibrate(read_table(spark, folder), keep=["doc_id"])


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
