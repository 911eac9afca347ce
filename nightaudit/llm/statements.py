"""DuckDB reference SQL for the parts of the corpus queries that have an exact expected result."""

_DOCUMENT_WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
"""

QUALITY_COUNTS_SQL = rf"""
WITH split AS ({_DOCUMENT_WORDS_SQL}), windows AS (
    SELECT doc_id, start, array_to_string(words[start : start + 7], ' ') AS phrase
    FROM split, unnest(range(1, len(words) - 6)) AS starts (start)
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered FROM windows, range(8) AS steps (step) GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

SUBSTRING_REMOVALS_SQL = f"""
WITH split AS ({_DOCUMENT_WORDS_SQL}), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), removed AS (
    SELECT DISTINCT doc_id, place + step AS place, true AS gone
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)), range(13) AS steps (step)
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN numbered USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""
