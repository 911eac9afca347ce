"""Allow or block pages by URL using explicit rules, falling back to gradient-boosted trees when no rule matches.

The trees use lexical features only. They are trained with Spark ML and compiled into a single SQL expression, so
classifying a URL needs two lookup joins for suffix statistics and is otherwise a row-level operation.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.columns import (
    expand_struct,
    let,
    extract_matches,
    pack_row,
    text_or_empty,
    unpack_row,
)
from nightaudit.operators.joins import lookup_join
from nightaudit.sources.scratch import materialize

# Features holding the block rate of labelled URLs per host suffix, mapped to the number of DNS labels in the suffix.
SUFFIX_RATES = {"top_level_rate": 1, "domain_rate": 2}
_SAMPLE_ROWS_PER_TASK = 25_000


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting settings. Training uses at most ``sample_rows`` labelled URLs, sampled by hash.

    Suffix statistics are computed over all labelled URLs. A suffix with fewer than ``suffix_support`` URLs is treated
    as unseen to avoid target leakage.
    """

    trees: int = 20
    depth: int = 4
    learning_rate: float = 0.3
    sample_rows: int = 200_000
    suffix_support: int = 20
    seed: int = 42


@dataclass(frozen=True)
class UrlModel:
    """Per-suffix and overall block rates, plus the tree ensemble as a log-odds expression over the features."""

    suffix_rates: DataFrame
    overall_rate: float
    log_odds: Column

    @classmethod
    def fit(
        cls, labelled_urls: DataFrame, settings: BoostingConfig = BoostingConfig()
    ) -> UrlModel:
        """Fit the model on rows with a ``url`` and a boolean ``blocked`` label.

        Unlabelled rows are dropped, and duplicate rows are counted separately. If there is only one class, the model
        predicts it for every URL. If there are no labels, it allows every URL.
        """
        examples = labelled_urls.select(
            *url_parts("url"), F.col("blocked").cast("double").alias("label")
        ).dropna()
        examples = materialize(examples)
        suffixes = F.array(
            *(
                F.substring_index("host", ".", -num_labels)
                for num_labels in SUFFIX_RATES.values()
            )
        )
        by_suffix = examples.select(
            "label", F.explode(F.array_distinct(suffixes)).alias("suffix")
        ).groupBy("suffix")
        rates = by_suffix.agg(
            F.avg("label").alias("rate"), F.count("*").alias("support")
        )
        rates = materialize(
            rates.filter(F.col("support") >= settings.suffix_support).drop("support")
        )
        overall_rate = examples.agg(F.avg("label")).first()[0] or 0.0
        if overall_rate in (0, 1):
            return cls(
                rates,
                overall_rate,
                F.lit(float("inf") if overall_rate else float("-inf")),
            )

        shuffled = examples.orderBy(F.xxhash64("url", F.lit(settings.seed)), "label")
        sample = materialize(shuffled.limit(settings.sample_rows))
        features = _with_features(sample, rates, overall_rate)
        feature_cols = [name for name in features.columns if name not in sample.columns]
        vectors = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(features.select("label", *feature_cols))
        estimator = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            seed=settings.seed,
        )
        model = estimator.fit(
            vectors.repartition(sample.count() // _SAMPLE_ROWS_PER_TASK + 1)
        )
        trees = (
            _parse_tree_expression(
                iter(tree.toDebugString.splitlines()[1:]), feature_cols
            )
            for tree in model.trees
        )
        margin = sum(
            tree * weight for tree, weight in zip(trees, model.treeWeights, strict=True)
        )
        return cls(rates, overall_rate, 2 * margin)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence. Ties are broken by the longer host, then by block over allow. If no
    rule matches, the URL is blocked when the model's probability is at least ``threshold``. A null URL, or one without
    ``://``, has an empty host and path and falls back to the model. Duplicate rows are each classified, and empty
    input returns no rows.
    """
    parsed = pages.select(pack_row(pages, keep), *url_parts("url"))
    features = _with_features(parsed, model.suffix_rates, model.overall_rate)
    probability = (1 / (1 + F.exp(-model.log_odds))).alias("block_probability")
    scored = features.select(
        "row", "host", "path", probability, expand_struct(_best_matching_rule(rules))
    )
    model_verdict = F.when(F.col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    classified = scored.withColumn("verdict", F.coalesce("verdict", model_verdict))
    return unpack_row(
        classified, "host", "path", "rule", "verdict", "block_probability"
    )


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Derive ``blocked`` for each ``url`` from the rules, or null if none matches. Use when no other labels exist."""
    with_verdicts = pages.select(*url_parts("url")).select(
        "url", expand_struct(_best_matching_rule(rules))
    )
    return with_verdicts.selectExpr("url", "verdict = 'block' AS blocked")


def url_parts(url_col: str) -> list[Column]:
    """Return non-null ``url``, ``host`` and ``path`` columns.

    The host is the full URL authority, with only ASCII letters lowercased.
    """
    text, pattern = text_or_empty(url_col), "://([^/?#]*)([^?#]*)"
    host = F.translate(
        F.regexp_extract(text, pattern, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return [
        text.alias("url"),
        host.alias("host"),
        F.regexp_extract(text, pattern, 2).alias("path"),
    ]


def lexical_features() -> dict[str, Column]:
    """Return numeric URL features as expressions over the ``url_parts`` columns."""

    def count_matches(text: Column | str, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def match_ratio(text: str, pattern: str) -> Column:
        return count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))

    query = F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    first_segment = F.regexp_extract("path", "[^/]+", 0)
    return {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "query_length": F.length(query),
        "first_label_length": F.length(F.substring_index("host", ".", 1)),
        "top_level_length": F.length(F.substring_index("host", ".", -1)),
        "extension_length": F.length(F.regexp_extract("path", r"\.(\w{1,8})$", 1)),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "parameters": count_matches(query, "[^&;]+"),
        "host_hyphens": count_matches("host", "-"),
        "escapes": count_matches("url", "[%@]"),
        "digit_ratio": match_ratio("url", r"\d"),
        "host_digit_ratio": match_ratio("host", r"\d"),
        "entropy": _entropy(F.col("url")),
        "host_entropy": _entropy(F.col("host")),
        "first_label_entropy": _entropy(F.substring_index("host", ".", 1)),
        "section_initials": F.ascii(first_segment) * 128
        + F.ascii(F.substring(first_segment, 2, 1)),
    }


def _with_features(
    parsed: DataFrame, suffix_rates: DataFrame, overall_rate: float
) -> DataFrame:
    for name, num_labels in SUFFIX_RATES.items():
        keyed = parsed.withColumn("suffix", F.substring_index("host", ".", -num_labels))
        joined = lookup_join(keyed, suffix_rates, "suffix").withColumn(
            name, F.coalesce("rate", F.lit(overall_rate))
        )
        parsed = joined.drop("suffix", "rate")
    lexical_cols = (
        value.cast("double").alias(name) for name, value in lexical_features().items()
    )
    return parsed.select("*", expand_struct(F.struct(*lexical_cols)))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - let(probability, lambda p: p * F.log2(p))

    return F.round(
        F.aggregate(
            F.array_distinct(extract_matches(text, "(?s).")),
            F.lit(0.0),
            add_entropy_term,
        ),
        9,
    )


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the highest-priority matching ``rule`` and its ``verdict``, both null if no rule matches."""

    def match_rule(rule: UrlRule) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(in_domain & F.col("path").startswith(rule.path), result)

    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    no_match = F.expr("named_struct('rule', string(NULL), 'verdict', string(NULL))")
    return F.coalesce(*map(match_rule, ranked), no_match)


def _parse_tree_expression(lines: Iterator[str], feature_cols: Sequence[str]) -> Column:
    """Parse the next subtree of a Spark ML debug string into a column expression.

    A subtree is either a ``Predict`` leaf or an ``If`` line, a left subtree, an ``Else`` line and a right subtree.
    """
    line = next(lines)
    split = re.search(r"If \(feature (\d+) <= (\S+)\)", line)
    if not split:
        return F.lit(float(line.partition("Predict:")[2]))
    left = _parse_tree_expression(lines, feature_cols)
    next(lines)
    return F.when(
        F.col(feature_cols[int(split[1])]) <= float(split[2]), left
    ).otherwise(_parse_tree_expression(lines, feature_cols))
