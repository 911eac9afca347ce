from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F

from nightaudit.llm import merkle
from nightaudit.schemas import TEXT, build_schema
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.rows import to_row_multiset, make_df


def root_by_hand(text):
    def digest(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in re.findall(r"[^\n]*\n|[^\n]+", text or ""):
        sentence_ends = {
            match.end()
            for match in re.finditer(
                r"(?<=.)([.?!]\s+|[。？！]\s*)", paragraph, re.ASCII
            )
        }
        sentences = (
            paragraph[start:end]
            for start, end in pairwise(sorted({0, *sentence_ends, len(paragraph)}))
        )
        paragraph_hash = digest(
            "paragraph", "".join(digest("sentence", sentence) for sentence in sentences)
        )
        sections[-1] += paragraph_hash
        if paragraph_hash[0] in "01" or not paragraph.encode().strip():
            sections.append("")
    return digest(
        "document",
        "".join(
            digest("section", child_hashes) for child_hashes in sections if child_hashes
        ),
    )


def test_root_hashes_match_reference(docs):
    texts = [
        *EDGE_CASE_TEXTS,
        "one\n",
        "one\n\n",
        "\none",
        "\n".join(map(str, range(50_000))),
        "x" * 1_000_000,
    ]
    texts += ["One. Two?  Three!\n3.5 is... four", "一。二！ 三", prose(1, 100_000)]
    fingerprints_df = merkle.fingerprints(
        with_conflicting_columns(docs([(None, text) for text in texts * 2]))
    )
    expected = {(text, root_by_hand(text), len(text or "")): 2 for text in texts}
    assert (
        to_row_multiset(fingerprints_df, "text", "fingerprint", "tree.length")
        == expected
    )
    assert len(set(map(root_by_hand, texts))) == len(texts) - 1


def test_tree_similarity_and_first_diff_offset(spark):
    expected = {
        ("aaa\nbbb\n", "aaa\nbbb\n"): (1, None),
        (None, ""): (1, None),
        ("", "a"): (0, 0),
        ("\U0001f33faa\nbbb\n", "\U0001f33faa\nccc\n"): (0.5, 4),
        ("aa\n\nbbb\nccc\n", "aa\n\nbbb\n"): (0.8, 8),
        ("aa\n\n", "aa\n\nbbbbbbbbbbbb"): (0.4, 4),
        ("aaa\nbbb\n", "bbb\naaa\n"): (1, 0),
        ("One. Four.", "One. Five."): (0.5, 5),
        ("a\nb. c. ", "a\nb. c. more"): (0.8, 8),
    }
    pairs_df = make_df(
        spark,
        build_schema(one=TEXT, other=TEXT),
        [{"one": left, "other": right} for left, right in expected],
    )
    trees_df = pairs_df.withColumns(
        {"a": merkle.tree("one"), "b": merkle.tree("other")}
    )
    tree_cols = F.col("a"), F.col("b")
    actual = to_row_multiset(
        trees_df.select(
            "one",
            "other",
            merkle.tree_similarity(*tree_cols),
            merkle.first_diff_offset(*tree_cols),
        )
    )
    assert actual == Counter((*pair, *result) for pair, result in expected.items())


def test_insertion_changes_one_branch_and_is_located(docs):
    lines = [prose(seed, 10) for seed in range(200)]
    text = "\n".join(lines)
    edited_text = "\n".join([*lines[:120], "Inserted.", *lines[120:]])
    before_df = merkle.fingerprints(docs([(1, text), (2, "same")]))
    after_df = merkle.fingerprints(docs([(1, edited_text), (2, "same"), (3, "new")]))
    inserted_row, new_doc_row = sorted(
        merkle.find_new_paragraphs(before_df, after_df).collect()
    )
    old_sections, new_sections = (
        df.filter("doc_id = 1").first().tree.children for df in (before_df, after_df)
    )
    assert (
        len(
            {section.hash for section in old_sections}
            - {section.hash for section in new_sections}
        )
        <= 1
    )
    assert (
        sum(len(section.children) for section in new_sections[: inserted_row.section])
        + inserted_row.paragraph
        == 120
    )
    assert (inserted_row.length, tuple(new_doc_row)) == (10, (3, 0, 0, 3))
    assert merkle.find_new_paragraphs(after_df, before_df).isEmpty()


def test_handles_empty_input(docs):
    assert merkle.fingerprints(docs([])).isEmpty()
