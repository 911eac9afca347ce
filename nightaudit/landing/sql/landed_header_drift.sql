-- For headers whose names hold no comma, quote or line break.
WITH layouts AS (
    SELECT dataset, replace(regexp_extract(regexp_replace(content, '^\x{FEFF}', ''), '[^\r\n]+'), '"', '') AS header,
           count(*) AS files, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM csv_files
    GROUP BY ALL
)
SELECT dataset, header,
       coalesce(array_to_string(list_filter(names, lambda name: name NOT IN string_split(header, ',')), ','), '')
           AS absent_columns,
       coalesce(array_to_string(list_filter(string_split(header, ','), lambda name: name NOT IN names), ','), '')
           AS unknown_columns,
       files, first_seen, last_seen
FROM layouts
JOIN (SELECT dataset, list(name ORDER BY place) AS names FROM declared_columns GROUP BY dataset) USING (dataset)
