"""Merkle tree document fingerprints. Equal root hashes mean equal texts, and differing subtrees locate edits.

A document is split into sections and each section into paragraphs, which include their trailing newline. A section
ends at a blank line. So that long texts without blank lines are still split, content-defined chunking also ends a
section after about one paragraph in eight, based on the paragraph's hash. An insertion therefore leaves all other
sections unchanged. The leaves are sentences, so an edit can be located and measured even in a single-paragraph text.

All hashes are SHA-256, with a different prefix at each level. Each tree is built within its row, so fingerprinting
requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.columns import (
    indices,
    let,
    extract_matches,
    pack_row,
    total,
    unpack_row,
)
from nightaudit.operators.joins import anti_join

# Each pattern's matches cover the text without gaps, so every character is hashed.
_PARAGRAPH_PATTERN = r"[^\n]+\n?|\n"
_SENTENCE_PATTERN = r"(?s).+?(?:[.?!]\s+|[。？！]\s*|\z)"


def fingerprints(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add the ``fingerprint`` (root hash) and the full Merkle ``tree`` to each row.

    Null text is treated as empty and produces a root with no sections. Ids do not affect the result, duplicate rows
    are preserved, and empty input returns no rows.
    """
    with_trees = docs.select(pack_row(docs, keep), tree("text").alias("tree"))
    return unpack_row(
        with_trees.withColumn("fingerprint", F.col("tree.hash")), "fingerprint", "tree"
    )


def tree(text: Column | str) -> Column:
    """Build the Merkle tree for ``text`` and return its root node.

    Every node has a ``hash`` and a ``length`` in code points. All nodes except sentences have ``children``.
    """

    def build_leaf(sentence: Column) -> Column:
        return F.struct(
            _hash_node("sentence", sentence).alias("hash"),
            F.length(sentence).cast("long").alias("length"),
        )

    def build_paragraph(paragraph: Column) -> Column:
        return _build_parent_node(
            "paragraph",
            F.transform(extract_matches(paragraph, _SENTENCE_PATTERN), build_leaf),
        )

    def build_sections(paragraphs: Column, nodes: Column) -> Column:
        def is_section_end(idx: Column) -> Column:
            return (
                (idx == F.size(nodes) - 1)
                | (nodes[idx]["hash"] < "2")
                | ~paragraphs[idx].rlike(r"\S")
            )

        def split_at_boundaries(ends: Column) -> Column:
            def build_section(end: Column, section_idx: Column) -> Column:
                start = F.coalesce(F.get(ends, section_idx - 1) + 1, F.lit(0))
                return _build_parent_node(
                    "section",
                    F.transform(F.sequence(start, end), lambda idx: nodes[idx]),
                )

            return F.transform(ends, build_section)

        return let(
            F.filter(indices(F.size(nodes)), is_section_end), split_at_boundaries
        )

    def build_root(paragraphs: Column) -> Column:
        return _build_parent_node(
            "document",
            let(
                F.transform(paragraphs, build_paragraph),
                lambda nodes: build_sections(paragraphs, nodes),
            ),
        )

    return let(extract_matches(text, _PARAGRAPH_PATTERN), build_root)


def tree_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Return the length-weighted Dice similarity of two trees' sentences, from 0 to 1.

    Sentence order is ignored, and duplicate sentences within a text count once. Equal texts score 1, even if empty.
    """

    def get_sentence_keys(root: Column) -> Column:
        leaves = F.flatten(F.flatten(root["children"]["children"])["children"])
        return F.array_distinct(
            F.transform(
                leaves, lambda leaf: F.concat_ws(":", leaf["length"], leaf["hash"])
            )
        )

    def sum_lengths(keys: Column) -> Column:
        return total(
            F.transform(keys, lambda key: F.substring_index(key, ":", 1).cast("long"))
        )

    def compute_dice(left: Column, right: Column) -> Column:
        return (
            2
            * sum_lengths(F.array_intersect(left, right))
            / (sum_lengths(left) + sum_lengths(right))
        )

    similarity = let(
        get_sentence_keys(left_tree),
        lambda left: let(
            get_sentence_keys(right_tree), lambda right: compute_dice(left, right)
        ),
    )
    return F.when(left_tree["hash"] == right_tree["hash"], 1.0).otherwise(similarity)


def first_diff_offset(left_tree: Column, right_tree: Column) -> Column:
    """Return the code point offset of the first sentence that differs between two trees, or null if they are equal.

    Only the first differing subtree is traversed.
    """

    def find_offset(left: Column, right: Column, levels: int) -> Column:
        mismatches = F.zip_with(
            left["children"],
            right["children"],
            lambda a, b: ~a["hash"].eqNullSafe(b["hash"]),
        )

        def descend(idx: Column) -> Column:
            prefix_length = total(F.slice(left["children"]["length"], 1, idx))
            if levels == 1:
                return prefix_length
            child_offset = find_offset(
                F.get(left["children"], idx), F.get(right["children"], idx), levels - 1
            )
            return prefix_length + F.coalesce(child_offset, F.lit(0))

        return let(F.array_position(mismatches, True).cast("int") - 1, descend)

    return F.when(
        left_tree["hash"] != right_tree["hash"],
        find_offset(left_tree, right_tree, levels=3),
    )


def find_new_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two outputs of ``fingerprints`` and return the paragraphs added to each ``doc_id``.

    Each row has the zero-based ``section`` index, the zero-based ``paragraph`` index within it, and the ``length``.
    Only changed sections of documents with different root hashes are expanded. Swap the arguments to find removed
    paragraphs. If a document's id is null or missing from ``before``, all of its paragraphs are new.
    """
    old, new = (df.select("doc_id", "tree.*") for df in (before, after))
    position_cols = ["doc_id"]
    for level in ("section", "paragraph"):
        new = anti_join(new, old.select("doc_id", "hash").distinct(), "doc_id", "hash")
        old = old.join(new.select("doc_id"), "doc_id", "left_semi").select(
            "doc_id", F.inline("children")
        )
        new = new.select(
            *position_cols, F.posexplode("children").alias(level, "node")
        ).select(*position_cols, level, "node.*")
        position_cols.append(level)
    return anti_join(
        new, old.select("doc_id", "hash").distinct(), "doc_id", "hash"
    ).select(*position_cols, "length")


def _build_parent_node(level: str, children: Column) -> Column:
    def build_node(nodes: Column) -> Column:
        digest = _hash_node(level, F.array_join(nodes["hash"], ""))
        return F.struct(
            digest.alias("hash"),
            total(nodes["length"]).alias("length"),
            nodes.alias("children"),
        )

    return let(children, build_node)


def _hash_node(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)
