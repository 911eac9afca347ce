"""Quality filtering with weak supervision: labeling rules vote or abstain, and their accuracy is learned from the data.

The label model follows Dawid and Skene (1979). Each rule has unknown accuracies on good and on bad documents, which
expectation-maximization (EM) estimates from the agreement between rules. No labels are required, and a single negative
vote does not reject a document that the other rules support.

All signals are computed per row, so text is never shuffled. Fitting needs only the document count for each vote
pattern, and there are at most 3 ** len(rules) patterns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.columns import (
    WORD_PATTERN,
    expand_struct,
    indices,
    let,
    pack_row,
    text_or_empty,
    total,
    unpack_row,
    split_words,
)
from nightaudit.sources.scratch import materialize

REPEAT_WINDOW = 8
# Reject documents that are too short or too repetitive, regardless of the rule votes.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to in is that it for with as was on
    der die das und den von zu mit ist nicht ein eine auf
    le la les de des et du un une dans pour que qui
    el los las y en del por con para se
""".split()

AGAINST, ABSTAIN, FOR = VOTES = range(3)

# Prior pseudo-counts for each rule's votes on good and on bad documents.
_PRIOR_IF_GOOD = (1, 4, 5)
_PRIOR_IF_BAD = (5, 4, 1)


@dataclass(frozen=True)
class LabelingRule:
    """Two SQL predicates over the signals. Votes AGAINST if ``bad`` holds, else FOR if ``good`` holds, else ABSTAIN."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), AGAINST)
            .when(F.expr(self.good), FOR)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", bad="n_symbols > 0.2 * n_words"),
    LabelingRule(
        "letters",
        bad="n_letters < 0.7 * word_chars",
        good="n_letters > 0.9 * word_chars",
    ),
    LabelingRule("letterless_words", bad="n_letterless_words > 0.25 * n_words"),
    LabelingRule("capitals", bad="n_capitals > 0.5 * n_letters"),
    LabelingRule("exclamations", bad="n_exclamations > 0.3 * n_words"),
    LabelingRule("repeated_lines", bad="n_dup_lines > 0.4 * n_lines"),
    LabelingRule("repeated_passages", bad="n_repeat_words > 0.3 * n_words"),
    LabelingRule("stutter", bad="n_stutters > 0.25 * n_words"),
    LabelingRule(
        "vocabulary",
        bad="n_distinct_words < least(0.5 * n_words, 4 * sqrt(n_words))",
        good="n_distinct_words > least(0.6 * n_words, 15 * sqrt(n_words))",
    ),
    LabelingRule(
        "stop_words",
        good="n_stop_words > 0.1 * n_words AND n_stop_words < 0.6 * n_words",
    ),
    LabelingRule(
        "sentences", good="n_sentences > n_words / 30 AND n_sentences < n_words / 3"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's vote probabilities, conditional on a document being good or bad.

    A bad document is assumed to receive at least one AGAINST vote. This makes the classes identifiable and prevents
    the model from splitting a clean corpus on an irrelevant feature.
    """

    rules: Sequence[LabelingRule]
    good_share: float
    if_good: Sequence[Sequence[float]]
    if_bad: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        signals_df: DataFrame,
        rules: Sequence[LabelingRule] = RULES,
        max_iter: int = 200,
    ) -> LabelModel:
        """Fit the model to the votes on all rows using EM, initialized by majority vote."""
        pattern_rows = (
            signals_df.groupBy(F.array(*(rule.vote() for rule in rules)))
            .count()
            .collect()
        )
        pattern_counts = dict(
            sorted((tuple(votes), count) for votes, count in pattern_rows)
        )
        posteriors = {
            votes: float(votes.count(FOR) >= votes.count(AGAINST))
            for votes in pattern_counts
        }
        for _ in range(max_iter):
            good_counts = {
                votes: count * posteriors[votes]
                for votes, count in pattern_counts.items()
            }
            bad_counts = {
                votes: count - good_counts[votes]
                for votes, count in pattern_counts.items()
            }
            model = cls(
                rules,
                good_share=(sum(good_counts.values()) + 1)
                / (sum(pattern_counts.values()) + 2),
                if_good=[
                    _estimate_vote_distribution(good_counts, index, _PRIOR_IF_GOOD)
                    for index in range(len(rules))
                ],
                if_bad=[
                    _estimate_vote_distribution(bad_counts, index, _PRIOR_IF_BAD)
                    for index in range(len(rules))
                ],
            )
            prev_posteriors, posteriors = posteriors, {
                votes: model.chance_of_good(votes) for votes in pattern_counts
            }
            if math.dist(prev_posteriors.values(), posteriors.values()) < 1e-9:
                break
        return model

    def chance_of_good(self, votes: Sequence[int]) -> float:
        log_odds = self._prior_odds() + sum(
            self._evidence(index, vote) for index, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds)) if AGAINST in votes else 1.0

    def posterior(self) -> Column:
        """Return ``chance_of_good`` as a column expression over the signals."""
        votes = [rule.vote() for rule in self.rules]
        log_ratios = (
            F.lit([self._evidence(index, value) for value in VOTES])[vote]
            for index, vote in enumerate(votes)
        )
        log_odds = sum(log_ratios, F.lit(self._prior_odds()))
        return F.when(
            F.lit(AGAINST).isin(*votes), 1 / (1 + F.exp(-log_odds))
        ).otherwise(1.0)

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule_index: int, vote: int) -> float:
        return math.log(self.if_good[rule_index][vote] / self.if_bad[rule_index][vote])


def judge(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    threshold: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the signal columns, the posterior ``quality``, and the ``base_failed`` and ``kept`` flags to each row.

    A row is kept if it does not match ``BASE_FAILURE_CONDITION`` and its quality is at least the threshold. Null text
    is treated as empty: its signals are 0 and it is not kept. Ids are ignored, and duplicate rows each count toward
    the fit and get the same prediction. Empty input returns no rows.
    """
    signals_df = materialize(compute_signals(docs, keep))
    predictions_df = _with_predictions(
        signals_df, LabelModel.fit(signals_df, rules), threshold
    )
    return unpack_row(predictions_df, *predictions_df.columns[1:])


def filter_quality_docs(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``judge`` marks as kept. Scans the text twice to avoid materializing or shuffling it."""
    signals_df = compute_signals(docs)
    return (
        _with_predictions(signals_df, LabelModel.fit(signals_df, rules), threshold)
        .filter("kept")
        .select("row.*")
    )


def compute_signals(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Return the input packed into a ``row`` struct, plus the signal columns that rules can reference."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    signals = let(
        split_words(text),
        lambda doc_words: let(
            lines, lambda doc_lines: _build_signals_struct(text, doc_words, doc_lines)
        ),
    )
    return docs.select(pack_row(docs, keep), "text").select(
        "row", expand_struct(signals)
    )


def _with_predictions(
    signals_df: DataFrame, model: LabelModel, threshold: float
) -> DataFrame:
    scored_df = signals_df.withColumns(
        {"quality": model.posterior(), "base_failed": F.expr(BASE_FAILURE_CONDITION)}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def _build_signals_struct(text: Column, tokens: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(tokens),
        "n_lines": F.size(lines),
        "n_letters": F.length(text) - count_matches(r"[^\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_letterless_words": count_matches(r"[^\p{L}\s](?<!\S.)[^\p{L}\s]*+(?!\S)"),
        "n_distinct_words": F.size(F.array_distinct(tokens)),
        "n_stutters": F.size(
            F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
        ),
        "n_stop_words": F.size(F.filter(tokens, lambda word: word.isin(STOP_WORDS))),
        "n_sentences": count_matches(r"[.?!](?<=\p{Ll}.)(?:\s+\p{Lu}|\s*\z)"),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _may_have_repeated_ngram(tokens: Column) -> Column:
    """Prefilter cheaply by hashing each word to one character. Rules out most texts, with no false negatives."""
    hashed_text = F.array_join(
        F.transform(tokens, lambda word: F.char(F.crc32(word).bitwiseAND(127))), ""
    )
    ngrams = F.regexp_extract_all(
        hashed_text, F.lit(f"(?s)(?=(.{{{REPEAT_WINDOW}}}))"), 1
    )
    return F.size(F.array_distinct(ngrams)) <= F.size(tokens) - REPEAT_WINDOW


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text. Sorting makes duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the whole array for each n-gram.
        ngram = F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("window"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return total(gaps)

    ngrams = F.transform(indices(F.size(tokens) - REPEAT_WINDOW + 1), build_ngram)
    return F.when(
        _may_have_repeated_ngram(tokens),
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _estimate_vote_distribution(
    pattern_counts: Mapping[tuple[int, ...], float],
    rule_index: int,
    prior: Sequence[float],
) -> list[float]:
    """Estimate one rule's vote distribution from the document count per vote pattern, smoothed by the prior."""
    vote_counts = list(prior)
    for votes, count in pattern_counts.items():
        vote_counts[votes[rule_index]] += count
    return [count / sum(vote_counts) for count in vote_counts]
