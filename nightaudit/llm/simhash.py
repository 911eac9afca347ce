"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

The search follows Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Fingerprints are
split into segments, each with its own hash table. Two similar fingerprints must nearly match in at least one segment,
so it is enough to probe a small Hamming ball around each segment and verify the full distance of each candidate.

Only distinct fingerprints are searched, so any number of exact duplicates costs one entry. Large numbers of near
duplicates create a few hot buckets, whose members are never collected. Fingerprints that probe a hot bucket are
paired by ``_find_pairs_via_midpoints``, which is also exact and does constant work per fingerprint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nightaudit.llm.columns import pack_row, text_or_empty, unpack_row
from nightaudit.operators.components import find_component_roots
from nightaudit.operators.joins import lookup_join
from nightaudit.sources.scratch import materialize

FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. ``segments`` and ``crowded_above`` affect performance, not the result."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    segments: int = 2
    crowded_above: int = 32

    def fingerprint(self, text: Column | str) -> Column:
        """Return the 64-bit SimHash as a long: the bits set in over half of the word shingles' XXH64 hashes.

        ASCII letters are lowercased first. Text shorter than a shingle forms one shingle; text with no words yields 0.
        """
        shingle_words = self.shingle_words
        seed = self.seed

        @F.arrow_udf("long")
        def simhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _compute_simhash(value.as_py(), shingle_words, seed)
                    for value in texts
                ],
                pa.int64(),
            )

        return simhash(text_or_empty(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame, config: SimHash = SimHash(), keep: Sequence[str] | None = None
) -> DataFrame:
    """Add each row's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Null, empty and blank texts all have fingerprint 0 and form one cluster. Matching uses only the text: duplicate
    rows share a cluster, but rows that only share an id need not. Null ids are ignored when choosing
    ``component_id``, so it is null only if every id in the cluster is null. Empty input returns no rows.
    """
    fingerprinted_df = materialize(_with_fingerprints(docs, config, keep))
    clustered_df = lookup_join(
        fingerprinted_df, _cluster_fingerprints(fingerprinted_df, config), "fingerprint"
    )
    return unpack_row(clustered_df, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` cluster: smallest id, nulls last, with ties broken by content."""
    fingerprinted_df = _with_fingerprints(docs, config)
    canonical_df = (
        _cluster_fingerprints(fingerprinted_df, config)
        .filter("leads")
        .select("fingerprint")
    )
    window = Window.partitionBy("fingerprint").orderBy(
        F.asc_nulls_last("doc_id"), F.expr("xxhash64(string(row))")
    )
    deduped_df = fingerprinted_df.withColumn(
        "rank", F.row_number().over(window)
    ).filter("rank = 1")
    return deduped_df.join(canonical_df, "fingerprint", "left_semi").select("row.*")


def find_similar_pairs(
    fingerprints_df: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return enough pairs of distinct fingerprints within ``max_distance`` to connect all such pairs transitively."""
    boundaries = [
        FINGERPRINT_BITS * i // config.segments for i in range(config.segments + 1)
    ]
    segments = [range(start, end) for start, end in pairwise(boundaries)]
    entries_df = _generate_segment_keys(fingerprints_df, segments, [0] * len(segments))
    bucket_flags_df = entries_df.groupBy("segment", "key").agg(
        (F.count("*") > config.crowded_above).alias("crowded")
    )
    flagged_df = lookup_join(
        entries_df, bucket_flags_df.filter("crowded"), "segment", "key"
    )
    members = F.collect_list(F.when(F.isnull("crowded"), F.col("fingerprint")))
    buckets_df = flagged_df.groupBy("segment", "key", "crowded").agg(
        members.alias("members")
    )

    # By the pigeonhole principle, a pair outside all of these radii differs in more than max_distance bits.
    radii = [
        (config.max_distance - i) // config.segments for i in range(config.segments)
    ]
    candidates_df = lookup_join(
        _generate_segment_keys(fingerprints_df, segments, radii),
        buckets_df,
        "segment",
        "key",
        how="inner",
    )
    neighbors_sql = f"filter(array_remove(members, fingerprint), x -> bit_count(x ^ fingerprint) <= {config.max_distance})"
    neighbors_df = candidates_df.selectExpr(
        "fingerprint", "crowded", f"{neighbors_sql} AS near"
    )
    matches_df = materialize(neighbors_df.filter("crowded OR size(near) > 0"))

    hot_fingerprints_df = matches_df.filter("crowded").select("fingerprint").distinct()
    verified_pairs_df = matches_df.select(
        "fingerprint", F.explode("near").alias("other")
    )
    return verified_pairs_df.union(
        _find_pairs_via_midpoints(hot_fingerprints_df, config.max_distance)
    )


def _with_fingerprints(
    docs: DataFrame, config: SimHash, keep: Sequence[str] | None = None
) -> DataFrame:
    return docs.select(
        pack_row(docs, keep), "doc_id", config.fingerprint("text").alias("fingerprint")
    )


def _cluster_fingerprints(fingerprinted_df: DataFrame, config: SimHash) -> DataFrame:
    """Map each distinct fingerprint to its ``component_id``; ``leads`` flags the canonical document's fingerprint."""
    distinct_df = materialize(
        fingerprinted_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    roots_df = find_component_roots(find_similar_pairs(distinct_df, config)).toDF(
        "fingerprint", "root"
    )
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    canonical_df = components_df.groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "fingerprint")).alias("leader")
    )
    return lookup_join(components_df, canonical_df, "root").selectExpr(
        "fingerprint",
        "leader.doc_id AS component_id",
        "leader.fingerprint = fingerprint AS leads",
    )


def _generate_segment_keys(
    fingerprints_df: DataFrame, segments: Sequence[range], radii: Sequence[int]
) -> DataFrame:
    """Generate the keys within each segment's radius. Keys above a fingerprint's own are skipped by symmetry."""

    def build_probe(segment_id: int, bits: range, radius: int) -> Column:
        segment_key = F.col("fingerprint").bitwiseAND(_build_bitmask(bits))
        return F.struct(
            F.lit(segment_id).alias("segment"),
            segment_key.alias("own"),
            _hamming_ball_masks(bits, radius).alias("flips"),
        )

    probes_df = fingerprints_df.select(
        "fingerprint",
        F.inline(F.array(*map(build_probe, range(len(segments)), segments, radii))),
    )
    keys_df = probes_df.withColumn("flip", F.explode("flips")).withColumn(
        "key", F.expr("own ^ flip")
    )
    return keys_df.filter("key <= own").select("fingerprint", "segment", "key")


def _find_pairs_via_midpoints(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Pair fingerprints via midpoints: two are within ``max_distance`` iff a point is within half that of both.

    Each fingerprint probes the points in its Hamming ball and is paired with the smallest fingerprint near each point.
    The number of rows per point is bounded by the size of the ball.
    """
    probes_df = fingerprints_df.select(
        "fingerprint",
        F.explode(
            _hamming_ball_masks(
                range(FINGERPRINT_BITS), max_distance - max_distance // 2
            )
        ).alias("flip"),
    )
    neighbor = F.when(F.bit_count("flip") <= max_distance // 2, F.col("fingerprint"))
    min_neighbor = F.min(neighbor).over(
        Window.partitionBy(F.expr("fingerprint ^ flip"))
    )
    return probes_df.select("fingerprint", min_neighbor.alias("other")).filter(
        "fingerprint <> other"
    )


def _hamming_ball_masks(bits: range, radius: int) -> Column:
    """Return all XOR masks that flip at most ``radius`` of the given bits."""
    masks = [
        _build_bitmask(flipped_bits)
        for count in range(radius + 1)
        for flipped_bits in combinations(bits, count)
    ]
    return F.from_json(F.lit(str(masks)), "array<long>")


def _build_bitmask(bits: Sequence[int]) -> int:
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
