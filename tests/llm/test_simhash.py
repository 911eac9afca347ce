from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from nightaudit.llm import queries, simhash
from nightaudit.llm.simhash import SimHash
from nightaudit.schemas import BIGINT, build_schema
from tests.llm.corpus import prose, with_conflicting_columns
from tests.rows import to_row_multiset, make_df


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_and_groups_match_brute_force(spark, odd_corpus):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in queries.read_table(spark, odd_corpus).collect()
    }
    component_ids = reference_connected_components(
        fingerprints,
        (
            ids
            for ids in combinations(fingerprints, 2)
            if hamming_distance(*map(fingerprints.get, ids)) <= 2
        ),
    )
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
    assert to_row_multiset(queries.simhash_groups(spark, odd_corpus)) == expected


@pytest.mark.parametrize(
    "method",
    [
        SimHash(),
        SimHash(crowded_above=2),
        SimHash(max_distance=3, crowded_above=5),
        SimHash(max_distance=4, segments=3),
    ],
)
def test_similar_pairs_yield_same_components_as_brute_force(spark, method):
    rng, fingerprints = random.Random(4), {0, -1, -(2**63), 2**63 - 1}
    for _ in range(25):
        current_bits = rng.getrandbits(64)
        for _ in range(20):
            current_bits ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(current_bits - 2**63)
    fingerprints |= {rng.getrandbits(14) for _ in range(60)}
    fingerprints_df = make_df(
        spark,
        build_schema(fingerprint=BIGINT),
        [{"fingerprint": value} for value in fingerprints],
    )
    actual_pairs = to_row_multiset(simhash.find_similar_pairs(fingerprints_df, method))
    assert all(
        0 < hamming_distance(*pair) <= method.max_distance for pair in actual_pairs
    )
    reference_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= method.max_distance
    )
    assert reference_connected_components(
        fingerprints, actual_pairs
    ) == reference_connected_components(fingerprints, reference_pairs)


def test_deduplication_keeps_one_row_per_group(docs):
    long_text, short_text = prose(1, 60_000), prose(2)
    duplicates = [
        (5, long_text),
        (4, f"{long_text} more"),
        *((doc_id, short_text.upper()) for doc_id in range(10, 300)),
        (9, short_text),
    ]
    edge_cases = [
        (9, short_text),
        (None, short_text),
        (9, prose(3)),
        (None, prose(4)),
        (None, prose(4)),
        (1, None),
        (2, ""),
        (3, " "),
    ]
    docs_df = with_conflicting_columns(docs(duplicates + edge_cases))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (4, f"{long_text} more"),
        (9, short_text),
        (9, prose(3)),
        (None, prose(4)),
        (1, None),
    ]
    assert to_row_multiset(deduped_df, "doc_id", "text", "fingerprint") == Counter(
        (*row, "mine") for row in expected
    )


def test_null_ids_are_grouped_but_ignored_when_choosing_component_id(docs):
    grouped_df = simhash.find_near_duplicates(
        with_conflicting_columns(docs([(None, "a"), (7, "A"), (7, "A"), (None, "b")]))
    )
    assert to_row_multiset(grouped_df, "doc_id", "component_id") == {
        (None, 7): 1,
        (7, 7): 2,
        (None, None): 1,
    }


def test_handles_empty_input(docs):
    assert simhash.find_near_duplicates(docs([])).isEmpty()
