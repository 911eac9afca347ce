"""Remove passages duplicated from earlier documents using Rabin-Karp hashes of sliding word windows.

There are about as many windows as words, so they are shuffled as one array per hash bucket instead of one row per
window. Each block of documents is deduplicated locally, and only the first occurrence of each window is sent to its
hash bucket. This limits skew: even a passage shared by a third of the corpus reaches its bucket only once per block.

A window is identified by a 64-bit hash and by its bucket, which is derived from a second hash. The bucket count grows
with the corpus, so the collision probability for a given window stays near 1e-13 at any scale.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from nightaudit.llm.batches import (
    group_by_key,
    iter_blocks,
    releasing_memory,
    find_run_starts,
    count_text_bytes,
)
from nightaudit.llm.columns import pack_row, total, unpack_row
from nightaudit.session import session_settings
from nightaudit.sources.scratch import materialize

WINDOW_WORDS = 13
BLOCK_BYTES = 6 * 1024 * 1024

# Odd bases for polynomial hashes modulo 2 ** 64: one fingerprints a window, the other assigns its bucket.
_NAME_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xC2B2AE3D27D4EB4F
_REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept_text", pa.binary()),
    ]
)


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    keep: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row with ``n_words``, ``n_removed``, the ``spans`` to remove and the ``kept_text``.

    A word is removed if it falls in a window that also occurs in a document with a smaller ``doc_id``. Windows are
    matched against the original input, and duplicates within a single document are kept. Spans are maximal, zero-based
    intervals of word positions with an exclusive ``end``. Text outside them is preserved, including whitespace.

    Null text has zero words and stays null. Text shorter than one window is unchanged. Rows that share an ID, such as
    duplicate rows, are not deduplicated against each other. Rows with a null ID cannot be ordered, so they are left
    unchanged and do not affect other rows. Empty input returns no rows. ``block_bytes`` sets how much text a task
    hashes at a time and does not affect the result.
    """
    return unpack_row(
        _compute_span_removals(docs, window, keep, block_bytes),
        "n_words",
        "n_removed",
        "spans",
        "kept_text",
    )


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return all rows with ``text`` replaced by the ``kept_text`` from ``find_repeated_spans``, which may be empty."""
    removals = _compute_span_removals(docs, window, None, BLOCK_BYTES)
    return removals.select(
        F.col("row").withField("text", F.col("kept_text")).alias("row")
    ).select("row.*")


def compute_rolling_hashes(tokens: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute the Rabin-Karp hash of each token window, modulo 2 ** 64, as a difference of two prefix sums."""
    powers = np.full(len(tokens), base, np.uint64).cumprod()
    inverse_powers = np.full(len(tokens), pow(base, -1, 1 << 64), np.uint64).cumprod()
    prefix_sums = np.append(np.uint64(0), (tokens * inverse_powers).cumsum())
    return (prefix_sums[window:] - prefix_sums[:-window]) * powers[window - 1 :]


def _compute_span_removals(
    docs: DataFrame, window: int, keep: Sequence[str] | None, block_bytes: int
) -> DataFrame:
    @F.arrow_udf(
        "n_words long, spans array<struct<start long, end long>>, kept_text binary"
    )
    def remove_spans(texts: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        pairs = zip(texts, duplicate_hashes, strict=True)
        return pa.array(
            [
                _remove_spans_from_text(text.as_py(), hashes.values, window)
                for text, hashes in pairs
            ],
            _REMOVAL_RESULT_TYPE,
        )

    # Shuffling the window hashes is by far the largest shuffle. Its files can be deleted once the result is materialized.
    with session_settings(
        docs.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        duplicates = materialize(_find_repeated_windows(docs, window, block_bytes))
    joined = docs.join(
        duplicates.hint("merge"), docs["doc_id"] == duplicates["doc_id"], "left"
    )
    results = joined.select(
        pack_row(docs, keep),
        remove_spans(docs["text"].cast("binary"), duplicates["hashes"]).alias("cut"),
    )
    return results.select(
        "row",
        "cut.n_words",
        total(F.transform("cut.spans", lambda span: span["end"] - span["start"])).alias(
            "n_removed"
        ),
        "cut.spans",
        F.col("cut.kept_text").cast("string").alias("kept_text"),
    )


def _find_repeated_windows(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Return each ``doc_id`` that shares windows with an earlier document, along with those windows' ``hashes``."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * (
        count_text_bytes(docs) // (num_partitions * block_bytes) + 1
    )

    @releasing_memory
    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_bytes):
            ids, hashes, bucket_hashes = _hash_windows(block, window)
            is_first, is_duplicate = _get_first_and_duplicate_masks(ids, hashes)
            yield _group_by_bucket(
                bucket_hashes[is_first] % num_buckets,
                ids[is_first],
                hashes[is_first],
                settled=False,
            )
            yield _group_by_bucket(
                _hash_doc_ids(ids[is_duplicate]) % num_buckets,
                ids[is_duplicate],
                hashes[is_duplicate],
                settled=True,
            )

    @releasing_memory
    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids = hashes = np.empty(0, np.int64)
        for block in iter_blocks(batches, 4 * block_bytes):
            yield pa.record_batch(
                _flatten_buckets(block, settled=True), ["doc_id", "hash"]
            )
            new_ids, new_hashes = _flatten_buckets(block, settled=False)
            ids = np.append(ids, new_ids)
            hashes = np.append(hashes, new_hashes)
            is_first, is_duplicate = _get_first_and_duplicate_masks(ids, hashes)
            yield pa.record_batch(
                [ids[is_duplicate], hashes[is_duplicate]], ["doc_id", "hash"]
            )
            ids, hashes = ids[is_first], hashes[is_first]

    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).dropna()
    # Sort so that a task retried after executor loss produces the same blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    windows = sorted_texts.mapInArrow(
        hash_blocks, "bucket int, settled boolean, ids array<long>, hashes array<long>"
    )
    by_bucket = windows.repartitionById(num_partitions, "bucket").groupBy("bucket")
    duplicates = by_bucket.applyInArrow(
        find_bucket_duplicates, "doc_id long, hash long"
    )
    return duplicates.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


def _hash_windows(
    block: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document ID, 64-bit hash and 32-bit bucket hash of every window in the block's documents."""
    doc_tokens = [_hash_words(text.as_py()) for text in block["text"]]
    tokens = np.concatenate(doc_tokens)
    doc_indices = np.repeat(
        np.arange(len(doc_tokens), dtype=np.int32), [len(words) for words in doc_tokens]
    )
    end_doc_indices = doc_indices[window - 1 :]
    within_doc = doc_indices[: len(end_doc_indices)] == end_doc_indices
    hashes = compute_rolling_hashes(tokens, window, _NAME_BASE)[within_doc].view(
        np.int64
    )
    bucket_hashes = (
        compute_rolling_hashes(tokens, window, _BUCKET_BASE)[within_doc]
        >> np.uint64(32)
    ).astype(np.uint32)
    return (
        block["doc_id"].to_numpy()[end_doc_indices[within_doc]],
        hashes,
        bucket_hashes,
    )


def _hash_doc_ids(ids: np.ndarray) -> np.ndarray:
    return (ids.view(np.uint64) * np.uint64(_BUCKET_BASE) >> np.uint64(32)).astype(
        np.uint32
    )


def _get_first_and_duplicate_masks(
    ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each hash with its smallest ID, and all occurrences with larger IDs."""
    order = np.argsort(hashes)
    starts = find_run_starts(hashes[order])
    counts = np.diff(starts, append=len(order))
    is_min_id = ids[order] == np.repeat(np.minimum.reduceat(ids[order], starts), counts)
    min_id_indices = order[is_min_id]
    is_first, is_duplicate = np.zeros((2, len(order)), bool)
    is_first[min_id_indices[find_run_starts(hashes[min_id_indices])]] = True
    is_duplicate[order[~is_min_id]] = True
    return is_first, is_duplicate


def _group_by_bucket(
    buckets: np.ndarray, ids: np.ndarray, hashes: np.ndarray, settled: bool
) -> pa.RecordBatch:
    bucket_ids, order, offsets = group_by_key(buckets.astype(np.int32))
    arrays = [
        pa.ListArray.from_arrays(offsets, values[order]) for values in (ids, hashes)
    ]
    return pa.record_batch(
        [bucket_ids, np.full(len(bucket_ids), settled), *arrays],
        ["bucket", "settled", "ids", "hashes"],
    )


def _flatten_buckets(block: pa.Table, settled: bool) -> list[np.ndarray]:
    filtered = block.filter(block["settled"].to_numpy() == settled)
    return [
        filtered[name].combine_chunks().flatten().to_numpy()
        for name in ("ids", "hashes")
    ]


def _remove_spans_from_text(
    text: bytes | None, duplicate_hashes: pa.Array | None, window: int
) -> tuple[int, list, bytes | None]:
    """Merge duplicate windows into maximal spans and remove each span along with its trailing whitespace."""
    if not text or duplicate_hashes is None:
        return len((text or b"").split()), [], text
    tokens = _hash_words(text)
    matches = np.flatnonzero(
        np.isin(
            compute_rolling_hashes(tokens, window, _NAME_BASE).view(np.int64),
            duplicate_hashes.to_numpy(),
        )
    )
    starts = matches[np.diff(matches, prepend=-np.inf) > window]
    ends = matches[np.diff(matches, append=np.inf) > window] + window

    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    kept_ranges = zip(
        chain([0], offsets[ends]), chain(offsets[starts], [len(text)]), strict=True
    )
    kept_text = b"".join(text[start:end] for start, end in kept_ranges)
    spans = [*zip(starts.tolist(), ends.tolist(), strict=True)]
    return len(tokens), spans, kept_text.rstrip() if len(tokens) in ends else kept_text
