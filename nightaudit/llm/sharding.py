"""Assign rows to size-balanced shards using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must be co-located are processed in descending size order, and a min-heap assigns each to the
least-loaded shard. Equal-sized groups are interchangeable, so the scheduler needs only a histogram of group sizes. The
histogram is small: a total size of T allows fewer than sqrt(2 T) distinct sizes, about 14 million for 100 TB and far
fewer in practice. The groups are ranked on the cluster, and the result is identical to scheduling them one at a time.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightaudit.llm.columns import pack_row, unpack_row
from nightaudit.operators.frames import literal_frame
from nightaudit.operators.joins import lookup_join
from nightaudit.operators.ordered import skew_aware_sort
from nightaudit.sources.scratch import materialize


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group_key: Column,
    size: Column,
    sort_key: Column,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's zero-based position within its shard by ``sort_key``.

    Rows with the same ``group_key`` share a shard, and null is treated as a regular key. Null or negative sizes count
    as 0. Load ties go to the lowest shard id, and equal-sized groups are assigned in key order. Rows that tie on
    ``sort_key``, such as duplicates, get adjacent slots. Empty input returns no rows. Groups can be arbitrarily large
    because their rows are never collected into a single task.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    weight = F.greatest(size.cast("long"), F.lit(0))
    keyed_df = df.select(
        pack_row(df, keep),
        F.struct(group_key.alias("key")).alias("group"),
        weight.alias("size"),
        sort_key.alias("order"),
    )
    groups_df = _with_global_position(
        keyed_df.groupBy("group").agg(F.sum("size").alias("size")),
        F.desc("size"),
        F.col("group"),
    )
    size_counts = (
        groups_df.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    schedule = schedule_runs(
        zip(
            size_counts["size"].to_pylist(),
            size_counts["count"].to_pylist(),
            strict=True,
        ),
        num_shards,
    )
    schedule_df = literal_frame(
        df.sparkSession,
        schedule,
        StructType.fromDDL("size long, to array<int>, ends array<long>"),
    )
    shard = F.expr("to[size(filter(ends, end -> end <= position))]")
    group_shards_df = lookup_join(groups_df, schedule_df, "size").select(
        "group", shard.alias("shard")
    )

    assigned_df = lookup_join(keyed_df, group_shards_df, "group").select(
        "row", "shard", "order"
    )
    ranked_df = _with_global_position(assigned_df, F.col("shard"), F.col("order"))
    shard_offsets_df = F.broadcast(
        ranked_df.groupBy("shard").agg(F.min("position").alias("first"))
    )
    return unpack_row(
        ranked_df.join(shard_offsets_df, "shard").withColumn(
            "slot", F.expr("position - first")
        ),
        "shard",
        "slot",
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order preserves slot order."""
    assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def schedule_runs(
    size_counts: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, list[int], list[int]]]:
    """For each (size, group count) pair, given largest first, yield the size, the target shards and the exclusive
    end of each shard's range of global group positions."""
    heap = [(0, shard) for shard in range(num_shards)]
    position = 0
    for size, count in size_counts:
        shard_counts = _assign_to_least_loaded(heap, size, count)
        yield size, [*shard_counts], [
            position + end for end in accumulate(shard_counts.values())
        ]
        position += count


def _assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter:
    """Assign ``count`` equal-sized groups to the least-loaded shards and return the number assigned to each.

    Shards within ``size`` of the minimum load receive groups round-robin until they reach the next shard's load, so
    full rounds are assigned in bulk.
    """
    if not size:
        return Counter({heap[0][1]: count})
    shard_counts = Counter()
    while count:
        least_loaded = [heapq.heappop(heap)]
        while (
            heap
            and len(least_loaded) < count
            and heap[0][0] < least_loaded[0][0] + size
        ):
            least_loaded.append(heapq.heappop(heap))
        rounds = count // len(least_loaded)
        if heap:
            rounds = min(rounds, max(1, (heap[0][0] - least_loaded[-1][0]) // size))
        for load, shard in least_loaded:
            heapq.heappush(heap, (load + rounds * size, shard))
            shard_counts[shard] += rounds
        count -= rounds * len(least_loaded)
    return shard_counts


def _with_global_position(df: DataFrame, *sort_keys: Column) -> DataFrame:
    """Add a contiguous, zero-based ``position`` in sort order. Collects only one row per partition to the driver."""
    id_columns = {
        "block": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    # Range partition bounds are sampled, so materialize the ids before anything depends on them.
    sorted_df = materialize(skew_aware_sort(df, *sort_keys).withColumns(id_columns))
    partition_stats = sorted(
        sorted_df.groupBy("block").agg(F.max("serial"), F.count("*")).collect()
    )
    ends = accumulate(count for _, _, count in partition_stats)
    offsets = [
        (partition_id, end - 1 - max_id)
        for (partition_id, max_id, _), end in zip(partition_stats, ends, strict=True)
    ]
    offsets_df = F.broadcast(
        literal_frame(
            df.sparkSession, offsets, StructType.fromDDL("block int, shift long")
        )
    )
    return sorted_df.join(offsets_df, "block").select(
        *df.columns, F.expr("serial + shift AS position")
    )
