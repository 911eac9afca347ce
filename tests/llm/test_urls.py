"""All URLs in these tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from nightaudit.llm import queries, urls
from nightaudit.llm.urls import BoostingConfig, UrlModel
from nightaudit.schemas import BOOLEAN, TEXT, build_schema
from tests.llm.corpus import prose, with_conflicting_columns
from tests.rows import to_row_multiset, make_df


@pytest.fixture
def pages(spark):
    schema = build_schema(url=TEXT, blocked=BOOLEAN)
    return lambda rows: make_df(
        spark, schema, [{"url": url, "blocked": blocked} for url, blocked in rows]
    )


def test_longest_matching_rule_takes_precedence(pages):
    expected = {
        "https://WWW.Example.com/en/a?x=/y#z": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "ftp://net/fr/://x": ("net", "/fr/://x", "net/fr/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "block"),
        "http://ÄB.net:80/es/": ("Äb.net:80", "/es/", None, "block"),
        "http://a.org/" + "x" * 200_000: ("a.org", "/" + "x" * 200_000, None, "block"),
        "example.com/en/": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    block_all_model = UrlModel.fit(
        pages([("http://a.org/", True), (None, True), ("http://b.org/", None)])
    )
    df = with_conflicting_columns(pages([(url, None) for url in expected] * 2))
    actual = to_row_multiset(
        urls.classify_urls(df, block_all_model, queries.URL_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == {(url, *result): 2 for url, result in expected.items()}


def test_lexical_features(pages):
    parts_df = pages([("http://aa-b1.cc/x/y.html?p=1&q=22#r&s", None)]).select(
        *urls.url_parts("url")
    )
    features = parts_df.withColumns(urls.lexical_features()).first()
    assert (
        features.url_length,
        features.host_depth,
        features.path_depth,
        features.parameters,
    ) == (37, 2, 2, 2)
    assert (
        features.host_digit_ratio,
        features.host_entropy,
        features.extension_length,
    ) == (1 / 8, 2.5, 4)


def test_model_generalises_to_held_out_urls(pages):
    rng = random.Random(2)
    words = prose(1, 400).lower().replace(".", "").split()

    def generate_example():
        host = rng.choice(words)
        path = "/".join(rng.sample(words, rng.randint(1, 3)))
        blocked_urls = [
            f"http://{rng.getrandbits(48):x}.com/{path}",
            f"http://{host}.top/{path}",
        ]
        blocked_urls += [f"http://{host}.org/{path}?a=1&b=2&c=3&d=4"]
        allowed_urls = [
            f"http://{host}.com/{path}",
            f"http://{host}.org/{path}?page=2",
            f"http://{host}.com/2024/{path}",
        ]
        blocked = rng.random() < 0.3
        return rng.choice(blocked_urls if blocked else allowed_urls), blocked

    model = UrlModel.fit(
        pages([generate_example() for _ in range(1500)]),
        BoostingConfig(trees=8, sample_rows=1000),
    )
    outcomes = to_row_multiset(
        urls.classify_urls(pages([generate_example() for _ in range(500)]), model),
        "blocked = (verdict = 'block')",
    )
    assert outcomes[True,] >= 490


def test_every_sample_page_gets_one_verdict(spark, data_dir):
    extract_dir = str(data_dir / "sf0.001")
    verdicts = queries.url_verdicts(spark, extract_dir).collect()
    assert Counter((row.page_id,) for row in verdicts) == to_row_multiset(
        queries.read_table(spark, extract_dir, "pages"), "page_id"
    )
    assert all(
        (row.verdict == "block") == (row.block_probability >= 0.5)
        for row in verdicts
        if row.rule is None
    )


def test_allows_all_urls_without_training_labels(pages):
    model = UrlModel.fit(pages([]))
    assert urls.classify_urls(pages([]), model).isEmpty()
    assert to_row_multiset(
        urls.classify_urls(pages([("http://a.org", None)]), model),
        "verdict",
        "block_probability",
    ) == {("allow", 0): 1}
