-- The records of each landed file whose quotes are all closed, as lists of unquoted fields. Record 1 is the header.
WITH grammar AS (
    SELECT '(?:"(?:[^"]|"")*"(?:[^",\r\n][^,\r\n]*)?|[^",\r\n][^,\r\n]*|)' AS field
), texts AS (
    SELECT file_id, dataset, regexp_replace(content, '^\x{FEFF}', '') AS text, (SELECT field FROM grammar) AS field
    FROM csv_files
), lines AS (
    SELECT file_id, dataset, field,
           list_filter(regexp_extract_all(text || chr(10), '(' || field || '(?:,' || field || ')*)[\r\n]', 1),
                       lambda line: line <> '') AS records
    FROM texts
    WHERE regexp_full_match(text, field || '(?:[,\r\n]' || field || ')*')
)
SELECT file_id, dataset, record_no,
       list_transform(
           regexp_extract_all(record || ',', '(' || field || '),', 1),
           lambda cell: replace(regexp_extract(cell, '^"((?:[^"]|"")*)"', 1), '""', '"')
                        || regexp_replace(cell, '^"(?:[^"]|"")*"', '')
       ) AS fields
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM lines)
