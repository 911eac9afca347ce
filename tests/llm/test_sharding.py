from __future__ import annotations

import heapq
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightaudit.llm import queries, sharding
from nightaudit.session import session_settings
from tests.llm.corpus import with_conflicting_columns
from tests.rows import to_row_multiset


def reference_shard_counts(sizes, n_shards):
    """Count the groups per (size, shard) under greedy longest-processing-time-first (LPT) scheduling."""
    heap = [(0, shard) for shard in range(n_shards)]
    counts = Counter()
    for size in sorted(sizes, reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        counts[size, shard] += 1
    return counts


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(0, 12) | st.integers(0, 500), st.integers(1, 60)),
    st.integers(1, 9),
)
def test_bulk_assignment_matches_sequential_assignment(size_counts, n_shards):
    actual, offset = Counter(), 0
    for size, shard_ids, end_offsets in sharding.schedule_runs(
        sorted(size_counts.items(), reverse=True), n_shards
    ):
        for shard, end in zip(shard_ids, end_offsets, strict=True):
            actual[size, shard], offset = end - offset, end
    assert actual == reference_shard_counts(Counter(size_counts).elements(), n_shards)


def test_duplicate_texts_share_a_shard_and_slots_are_contiguous(spark, odd_corpus):
    texts = {
        row.doc_id: (row.text or "").encode()
        for row in queries.read_table(spark, odd_corpus).collect()
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = sorted(queries.shard_assignments(spark, odd_corpus).collect())
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    assert [row[:4] for row in rows] == expected
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        group_sizes[texts[row.doc_id], row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert len(group_sizes) == len(set(texts.values()))
    assert Counter(
        (size, shard) for (_, shard), size in group_sizes.items()
    ) == reference_shard_counts(group_sizes.values(), 8)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_writes_shards_in_slot_order_with_skew_nulls_and_duplicates(docs, tmp_path):
    rng = random.Random(1)
    other_rows = [
        (doc_id, "x" * rng.randint(1, 9), "en", f"s{doc_id % 40}")
        for doc_id in range(200)
    ]
    hot_key_rows = [(7, "x" * 20, "en", "hot")] * 100
    docs_df = with_conflicting_columns(
        docs([*hot_key_rows, (None, None), (None, "x" * 10**6), *other_rows])
    )
    sharded_df = sharding.assign_shards(
        docs_df, 4, F.col("source"), F.length("text"), F.col("doc_id")
    )
    assert to_row_multiset(sharded_df.drop("shard", "slot")) == to_row_multiset(docs_df)
    assert to_row_multiset(sharded_df.filter("shard < 2"), "shard", "source") == {
        (0, None): 2,
        (1, "hot"): 100,
    }
    sharding.write_shards(sharded_df, str(tmp_path / "out"))
    for shard in range(4):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_handles_empty_input_and_rejects_zero_shards(docs):
    columns = F.col("text"), F.col("n_chars"), F.col("doc_id")
    assert sharding.assign_shards(docs([]), 3, *columns).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        sharding.assign_shards(docs([]), 0, *columns)
