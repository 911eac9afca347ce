"""Tests for license detection. All repositories and copyright holders are fictional."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from nightaudit.llm import licenses
from nightaudit.llm.license_texts import NOTICES, TEMPLATES
from nightaudit.schemas import TEXT, build_schema
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.rows import to_row_multiset, make_df

FILES_SCHEMA = build_schema(repository=TEXT, path=TEXT, text=TEXT)


@pytest.fixture
def files(spark):
    return lambda rows: make_df(
        spark,
        FILES_SCHEMA,
        [dict(zip(FILES_SCHEMA.names, row, strict=True)) for row in rows],
    )


def make_source_with_header(notice):
    lines = [
        "Copyright 2024 Example Ltd. All rights reserved.",
        "",
        *notice.splitlines(),
    ]
    return (
        "/*\n"
        + "".join(f" * {line}\r\n" for line in lines)
        + " */\nint main() { return 0; }\n"
    )


def test_detects_notices_anywhere_in_file(files):
    expected = {
        make_source_with_header(notice): spdx for spdx, notice in NOTICES.items()
    } | dict.fromkeys(EDGE_CASE_TEXTS)
    expected |= {
        f"{prose(1, 100_000)}\nReleased under the MIT License.": "MIT",
        f"{prose(2)}\nThis work is licensed under the GNU General Public License, version 3.\n{prose(3)}": "GPL-3.0",
        "All rights reserved.\nmore\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "Drivers must carry a license at all times.": None,
        prose(4): None,
    }
    scanned_df = licenses.scan(
        with_conflicting_columns(
            files(("r", f"{i}.c", text) for i, text in enumerate(expected))
        )
    )
    assert dict(scanned_df.select("text", "license").collect()) == expected


def test_matches_full_notice_rather_than_fragment(files):
    two_clauses = NOTICES["BSD-2-Clause"]
    third_clause = (
        "Neither the name of the University of Exampleton nor the\n"
        "names of its contributors may be used to endorse or promote\n"
        "products derived from this\n"
        "software without specific prior written permission."
    )
    disclaimer = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDER AND ITS CONTRIBUTORS "AS IS".'
    expected = {}
    for spdx, clauses in {
        "BSD-2-Clause": [two_clauses],
        "BSD-3-Clause": [two_clauses, third_clause],
    }.items():
        notice = "\n\n".join([*clauses, disclaimer])
        texts = {
            "lib/LICENSE": notice,
            "lib/a.c": "code",
            "b.c": make_source_with_header(notice),
            "c.txt": "\n".join(notice.split()),
        }
        expected |= {(spdx, path, text, spdx): 1 for path, text in texts.items()}
    assert (
        to_row_multiset(
            licenses.scan(files(row[:3] for row in expected)),
            *FILES_SCHEMA.names,
            "license",
        )
        == expected
    )


def test_longer_notice_in_same_file_is_not_preferred_for_its_length(files):
    bundled_notice = NOTICES["BSD-3-Clause"].replace(
        "the copyright holder", "Example Ltd."
    )
    text = f"{NOTICES['Apache-2.0']}\n\nOne helper comes with these terms:\n\n{bundled_notice}"
    assert (
        licenses.scan(files([("r", "LICENSE", text)])).first().license == "Apache-2.0"
    )


def test_detects_notices_inside_long_lines(files):
    notices = {notice: spdx for spdx, notice in NOTICES.items()} | {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "They stood up for all rights of the tenants.": None,
        "Wir arbeiten mit Software.": None,
    }
    expected = {
        " ".join(f"{prose(1, 2000)} {notice} {prose(2, 2000)}".split()): spdx
        for notice, spdx in notices.items()
    }
    scanned_df = licenses.scan(
        files(("r", f"{i:02}.txt", text) for i, text in enumerate(expected))
    )
    assert [row.license for row in scanned_df.orderBy("path").collect()] == [
        *expected.values()
    ]


def test_similarity_matches_tf_idf_cosine(files):
    def count_terms(text):
        tokens = re.findall(r"\d+\.\d+|[a-z\d]+", text.lower())
        return Counter([*tokens, *pairwise(tokens)])

    doc_freqs = Counter(
        term
        for _, term in {
            (spdx, term) for spdx, text in TEMPLATES for term in count_terms(text)
        }
    )
    idf = {
        term: 1 + math.log(len(dict(TEMPLATES)) / count)
        for term, count in doc_freqs.items()
    }

    def to_unit_vector(text):
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    line = "This little tool is made available under the terms of the Mozilla Public License, version 2.0"
    line_vector = to_unit_vector(line)
    max_similarity = max(
        sum(
            line_vector.get(term, 0) * weight
            for term, weight in to_unit_vector(text).items()
        )
        for _, text in TEMPLATES
    )
    actual = licenses.scan(files([("r", "a", line)])).first()
    assert (actual.license, actual.similarity) == (
        "MPL-2.0",
        pytest.approx(max_similarity),
    )


def test_files_inherit_from_nearest_ancestor_license_file(files, join_settings):
    cases = {
        ("r", "LICENSE", NOTICES["MIT"]): ("MIT", "LICENSE"),
        ("r", "src/deep/er/a.c", "code"): ("MIT", "LICENSE"),
        ("r", "src/license.py", "code"): ("MIT", "LICENSE"),
        ("r", "lib/COPYING.txt", NOTICES["GPL-2.0"]): ("GPL-2.0", "lib/COPYING.txt"),
        ("r", "/lib//x/b.c", None): ("GPL-2.0", "lib/COPYING.txt"),
        ("r", "library/c.c", ""): ("MIT", "LICENSE"),
        ("r", "lib/own.c", make_source_with_header(NOTICES["ISC"])): (
            "ISC",
            "lib/own.c",
        ),
        ("r", "odd/Licence.md", "Ask us first."): ("NOASSERTION", "odd/Licence.md"),
        ("r", "odd/d.c", "code"): ("NOASSERTION", "odd/Licence.md"),
        ("other", "lib/e.c", "code"): (None, None),
        (None, "LICENSE", NOTICES["ISC"]): ("ISC", "LICENSE"),
        (None, "f.c", "code"): (None, None),
        ("r", None, "code"): (None, None),
    }
    scanned_df = licenses.scan(files([*cases, *cases]))
    assert to_row_multiset(
        scanned_df, *FILES_SCHEMA.names, "license", "declared_in"
    ) == {(*file, *expected): 2 for file, expected in cases.items()}


def test_handles_empty_input(files):
    assert licenses.scan(files([])).isEmpty()
