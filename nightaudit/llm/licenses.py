"""Detect the license of every file in a collection of repositories.

In-file notices and full license files are matched against templates by cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams. A file without its own notice inherits from the license file in its nearest ancestor
directory. Passages and directories are deduplicated before being scored or resolved, so a notice or directory
shared by many files costs only a lookup per file.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.llm.columns import (
    let,
    literal_table,
    extract_matches,
    pack_row,
    text_or_empty,
    unpack_row,
)
from nightaudit.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES
from nightaudit.operators.joins import lookup_join
from nightaudit.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[sc]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser|lib|mit|bsd|apache\d?))?$"

# Keywords used to locate candidate notices. They do not mark a notice's boundaries.
LICENSE_KEYWORDS = (
    *(
        "licens",
        "licenc",
        "copyright",
        "rights",
        "permi",
        "distribut",
        "warrant",
        "conditions",
        "software",
    ),
    *("contributors", "public domain", "creative commons", "cc by", "cc-by", "cc0"),
)
_COMMENT_LINE_PATTERN = r"^\s*([#*;%!]|/[/*]|--|<!--)"
# A window must contain more than this fraction of its template's distinct tokens. Otherwise, an unrelated
# "all rights" would match "All rights reserved".
_WINDOW_OVERLAP = 0.75


def scan(
    files: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.6,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``license``, ``similarity`` and ``declared_in`` to rows of ``repository``, ``path`` and ``text``.

    ``templates`` holds (identifier, text) pairs, and a license may have several. The notice is the most similar
    passage anywhere in the file that meets the threshold, with lines and blocks taking precedence over token windows.
    License files use the first such passage, since the terms of bundled works follow the project's own. Among the
    licenses that match the notice, the one with the highest coverage is selected. Coverage is the weight of the
    template terms present minus the weight of those missing. Ties are broken by identifier, and a bare "All rights
    reserved" is used only if nothing else matches.

    ``declared_in`` is the path of the file that declares the license. A license file with no match marks its
    directory as ``UNRECOGNISED``, since a parent directory's license may not apply there. A file with no notice and
    no license file to inherit from gets nulls.

    Null text is treated as empty. A file with a null repository or path is classified by its own text only, and
    neither inherits nor propagates a license. Duplicate rows are preserved, and empty input returns no rows.
    """
    records = [
        {"template": idx, "license": spdx, "text": text}
        for idx, (spdx, text) in enumerate(templates)
    ]
    templates_df = literal_table(
        files.sparkSession, records, "template int, license string, text string"
    )
    tokenized_templates = [
        tokens
        for _, tokens in sorted(
            templates_df.select("template", _tokenize("text")).collect()
        )
    ]
    vocabulary = _build_vocabulary(
        templates_df, len({record["license"] for record in records})
    )

    parts = extract_matches("path", "[^/]+")
    is_license_file = F.coalesce(
        F.try_element_at(parts, F.lit(-1)).rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    parsed = files.select(
        pack_row(files, keep),
        F.monotonically_increasing_id().alias("file"),
        "repository",
        "path",
        F.when(F.size(parts) > 0, F.slice(parts, 1, F.size(parts) - 1)).alias(
            "directory"
        ),
        is_license_file.alias("is_license_file"),
        _extract_passages(text_or_empty(), is_license_file).alias("passages"),
        _extract_candidate_windows(text_or_empty(), tokenized_templates).alias(
            "windows"
        ),
    )
    candidates = materialize(parsed)
    with_matches = candidates.drop("passages", "windows").join(
        _find_best_matches(candidates, vocabulary, threshold), "file", "left"
    )
    unrecognised = _match_struct(
        F.lit(2), F.lit(None).cast("double"), F.lit(UNRECOGNISED)
    )
    direct_match = F.coalesce(
        "match", F.when(F.col("is_license_file"), unrecognised)
    ).withField("declared_in", F.col("path"))
    classified = materialize(with_matches.withColumn("match", direct_match))

    resolved = lookup_join(
        classified, _resolve_inherited_licenses(classified), "repository", "directory"
    )
    final_matches = resolved.select(
        "row", F.coalesce("match", "inherited").alias("match")
    ).select("row", "match.*")
    return unpack_row(
        final_matches.withColumn("similarity", -F.col("closeness_rank")),
        "license",
        "similarity",
        "declared_in",
    )


def _has_license_keyword(passage: Column) -> Column:
    return let(
        F.lower(passage),
        lambda lower: F.exists(
            F.lit([*LICENSE_KEYWORDS]), lambda keyword: lower.contains(keyword)
        ),
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract the line, paragraph and comment block around each license keyword.

    Adjacent lines or paragraphs that each contain a keyword are also merged into one passage. For license files, the
    title and full text are included as well.
    """

    # A span's first and last line numbers are packed into one long, since Spark deduplicates structs in quadratic time.
    def merge_adjacent(spans: Column) -> Column:
        starts = F.filter(
            spans, lambda span, idx: span.isNotNull() & F.get(spans, idx - 1).isNull()
        )
        ends = F.filter(
            spans, lambda span, idx: span.isNotNull() & F.get(spans, idx + 1).isNull()
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: _pack_int_pair(_unpack_high(start), _unpack_low(end)),
        )

    def build_passages(lines: Column) -> Column:
        def match_lines(pattern: str) -> Column:
            return F.transform(
                lines,
                lambda line, idx: F.when(line.rlike(pattern), _pack_int_pair(idx, idx)),
            )

        def get_span_text(span: Column) -> Column:
            return F.trim(
                F.array_join(
                    F.slice(
                        lines,
                        _unpack_high(span) + 1,
                        _unpack_low(span) - _unpack_high(span) + 1,
                    ),
                    " ",
                )
            )

        def find_keyword_spans(spans: Column) -> Column:
            keyword_spans = F.transform(
                spans,
                lambda span: F.when(_has_license_keyword(get_span_text(span)), span),
            )
            return let(
                keyword_spans,
                lambda matched: F.concat(
                    F.array_compact(matched), merge_adjacent(matched)
                ),
            )

        title = F.get(F.array_compact(match_lines(r"\S")), 0) + 1
        spans = F.concat(
            find_keyword_spans(F.array_compact(match_lines(r"\p{L}"))),
            find_keyword_spans(let(match_lines(r"[\p{L}\d]"), merge_adjacent)),
            F.filter(
                let(match_lines(_COMMENT_LINE_PATTERN), merge_adjacent),
                lambda span: _has_license_keyword(get_span_text(span)),
            ),
            F.array(
                F.when(is_license_file, title),
                F.when(is_license_file, _pack_int_pair(F.lit(0), F.size(lines) - 1)),
            ),
        )
        distinct_spans = F.array_distinct(F.array_compact(spans))
        return F.transform(
            distinct_spans,
            lambda span: _passage_struct(
                get_span_text(span), _unpack_high(span), _unpack_low(span)
            ),
        )

    return F.when(
        is_license_file | _has_license_keyword(text),
        let(F.split(text, r"\R"), build_passages),
    ).otherwise(F.array())


def _extract_candidate_windows(
    text: Column, tokenized_templates: Sequence[Sequence[str]]
) -> Column:
    """Extract template-length token windows to detect notices embedded in long lines or other text.

    A template is aligned with the text at every shared bigram that contains a license keyword, even across line breaks.
    """
    anchors = defaultdict(list)
    for template_id, template_tokens in enumerate(tokenized_templates):
        for offset, bigram in enumerate(map(" ".join, pairwise(template_tokens))):
            if any(keyword in bigram for keyword in LICENSE_KEYWORDS):
                anchors[bigram].append({"template": template_id, "offset": offset})
    anchor_map = F.from_json(
        F.lit(json.dumps(anchors)),
        "map<string, array<struct<template long, offset long>>>",
    )
    templates = F.from_json(
        F.lit(json.dumps(tokenized_templates)), "array<array<string>>"
    )

    def find_alignments(bigram: Column, idx: Column) -> Column:
        def align(anchor: Column) -> Column:
            return _pack_int_pair(
                F.greatest(idx - anchor["offset"], F.lit(0)), anchor["template"]
            )

        return F.when(
            bigram.isin([*anchors]),
            F.transform(F.try_element_at(anchor_map, bigram), align),
        )

    def build_windows(flattened: Column) -> Column:
        tokens = flattened["tokens"]
        line_numbers = flattened["lines"]

        def build_window(alignment: Column) -> Column:
            start = _unpack_high(alignment)
            template_tokens = F.get(templates, _unpack_low(alignment))
            window_tokens = F.slice(tokens, start + 1, F.size(template_tokens))
            overlap = F.size(
                F.array_intersect(template_tokens, window_tokens)
            ) / F.size(F.array_distinct(template_tokens))
            first_line = F.get(line_numbers, start)
            last_line = F.get(line_numbers, start + F.size(window_tokens) - 1)
            return F.when(
                overlap > _WINDOW_OVERLAP,
                _passage_struct(
                    F.array_join(window_tokens, " "), first_line, last_line
                ),
            )

        alignments = F.array_distinct(
            F.flatten(F.array_compact(F.transform(_bigrams(tokens), find_alignments)))
        )
        return F.array_compact(F.transform(alignments, build_window))

    def flatten_tokens(tokens_by_line: Column) -> Column:
        line_numbers = F.transform(
            tokens_by_line, lambda tokens, idx: F.array_repeat(idx, F.size(tokens))
        )
        return F.struct(
            F.flatten(tokens_by_line).alias("tokens"),
            F.flatten(line_numbers).alias("lines"),
        )

    tokens_by_line = F.transform(F.split(text, r"\R"), _tokenize)
    return F.when(
        _has_license_keyword(text),
        let(let(tokens_by_line, flatten_tokens), build_windows),
    ).otherwise(F.array())


def _passage_struct(text: Column, first_line: Column, last_line: Column) -> Column:
    return F.struct(
        text.alias("text"), first_line.alias("first_line"), last_line.alias("last_line")
    )


def _pack_int_pair(high: Column, low: Column) -> Column:
    return F.shiftleft(high.cast("long"), 32) + low


def _unpack_high(packed: Column) -> Column:
    return F.shiftright(packed, 32).cast("int")


def _unpack_low(packed: Column) -> Column:
    return (packed % 2**32).cast("int")


def _find_best_matches(
    candidates: DataFrame, vocabulary: DataFrame, threshold: float
) -> DataFrame:
    """Return the best ``match`` for each ``file``, omitting files with no match."""
    texts = candidates.withColumns(
        {"whole": F.size("passages"), "texts": F.concat("passages", "windows")}
    )
    exploded = texts.selectExpr(
        "file", "is_license_file", "whole", "posexplode(texts) AS (at, found)"
    )
    passages = exploded.selectExpr(
        "file",
        "is_license_file",
        "found.*",
        "at >= whole AS is_window",
        "unhex(md5(found.text)) AS passage",
    )
    term_freqs = _compute_term_frequencies(
        passages.select("passage", "text").dropDuplicates(["passage"]), "passage"
    )
    # The templates bound the vocabulary size, so it is safe to broadcast. Out-of-vocabulary terms get the minimum IDF,
    # the same as a term that appears in every template.
    weighted = term_freqs.join(F.broadcast(vocabulary), "term", "left").withColumn(
        "weight", F.expr("tf * nvl(idf, 1)")
    )
    norms = weighted.groupBy("passage").agg(
        F.expr("sqrt(sum(weight * weight)) AS norm")
    )
    postings = weighted.select("passage", "weight", F.inline("postings"))
    dot_products = postings.groupBy("passage", "template", "license").agg(
        F.expr("sum(weight * unit_weight) AS dot"),
        F.expr("round(2 * sum(term_weight) - max(template_weight), 6) AS cover"),
    )
    similarities = dot_products.join(norms, "passage").withColumn(
        "cosine", F.expr("round(dot / norm, 9)")
    )
    above_threshold = similarities.filter(F.col("cosine") >= threshold).groupBy(
        "passage", "license"
    )
    by_license = above_threshold.agg(
        F.max("cover").alias("cover"), F.max("cosine").alias("cosine")
    )
    match = _match_struct(
        (F.col("license") == ALL_RIGHTS_RESERVED).cast("int"),
        F.col("cosine"),
        F.col("license"),
    ).alias("match")
    passage_matches = by_license.groupBy("passage").agg(
        F.collect_list(F.struct(match, "cover")).alias("readings")
    )
    matched = lookup_join(
        passages.drop("text"), passage_matches, "passage", how="inner"
    )
    return _resolve_file_matches(
        matched.select("*", F.inline("readings")).drop("readings")
    )


def _resolve_file_matches(passage_matches: DataFrame) -> DataFrame:
    """Select one ``match`` per file, considering only passages that overlap the file's notice."""
    file_window = Window.partitionBy("file")
    position = F.when(F.col("is_license_file"), F.col("last_line")).alias("place")
    notice = F.min(
        F.struct(
            "match.kind_rank", position, "is_window", "match", "first_line", "last_line"
        )
    )
    overlapping = passage_matches.withColumn("notice", notice.over(file_window)).filter(
        "match.kind_rank = notice.kind_rank AND first_line <= notice.last_line AND last_line >= notice.first_line"
    )
    # The passage closest to the notice's license determines which other licenses are candidates for the same text.
    passage_rank = F.when(
        F.expr("match.license = notice.match.license"),
        F.struct("match.closeness_rank", "passage"),
    )
    with_closest = overlapping.withColumn(
        "closest", F.min(passage_rank).over(file_window)
    )
    candidate_licenses = F.collect_set(
        F.when(F.expr("passage = closest.passage"), F.col("match.license"))
    )
    candidates = with_closest.withColumn(
        "rivals", candidate_licenses.over(file_window)
    ).filter("array_contains(rivals, match.license)")
    best_by_coverage = F.min(
        F.struct((-F.col("cover")).alias("cover_rank"), "is_window", "match")
    )
    return candidates.groupBy("file").agg(best_by_coverage["match"].alias("match"))


def _build_vocabulary(templates: DataFrame, num_licenses: int) -> DataFrame:
    """Build an inverted index of the templates: each ``term`` with its ``idf`` across licenses and its ``postings``."""
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    term_freqs = _compute_term_frequencies(templates, "template", "license").withColumn(
        "idf", 1 + F.log(num_licenses / doc_freq)
    )
    weighted = term_freqs.selectExpr(
        "*",
        "tf * idf AS term_weight",
        "sum(tf * idf) OVER (PARTITION BY template) AS template_weight",
        "tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template)) AS unit_weight",
    )
    postings = F.collect_list(
        F.struct("template", "license", "term_weight", "template_weight", "unit_weight")
    )
    return weighted.groupBy("term", "idf").agg(postings.alias("postings"))


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` of the unigrams and bigrams in each ``text``."""
    ngrams = let(_tokenize("text"), lambda tokens: F.concat(tokens, _bigrams(tokens)))
    terms = texts.select(*keys, F.explode(ngrams).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _tokenize(text: Column | str) -> Column:
    return extract_matches(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")),
        r"\d+\.\d+|[\p{L}\d]+",
    )


def _bigrams(tokens: Column) -> Column:
    return F.array_compact(
        F.transform(
            tokens,
            lambda token, idx: F.concat(token, F.lit(" "), F.get(tokens, idx + 1)),
        )
    )


def _match_struct(kind_rank: Column, similarity: Column, spdx: Column) -> Column:
    """Build a match struct whose fields are ordered so that the best match sorts first."""
    return F.struct(
        kind_rank.alias("kind_rank"),
        (-similarity).alias("closeness_rank"),
        spdx.alias("license"),
    )


def _resolve_inherited_licenses(classified: DataFrame) -> DataFrame:
    """Return the ``inherited`` match for each ``directory``, taken from the nearest license file at or above it."""
    license_files = classified.filter("is_license_file").withColumnRenamed(
        "directory", "ancestor"
    )
    declared = license_files.groupBy("repository", "ancestor").agg(
        F.min("match").alias("match")
    )
    ancestors = F.expr(
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    paths = (
        classified.select("repository", "directory")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    ancestor_matches = lookup_join(
        paths, declared, "repository", "ancestor", how="inner"
    )
    return ancestor_matches.groupBy("repository", "directory").agg(
        F.max_by("match", F.size("ancestor")).alias("inherited")
    )
