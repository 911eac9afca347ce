WITH badly_headed AS (
    SELECT file_id
    FROM (SELECT file_id, dataset, unnest(fields) AS name FROM landed_records WHERE record_no = 1)
    LEFT JOIN declared_columns USING (dataset, name)
    GROUP BY file_id
    HAVING count(kind) < count(*) OR count(DISTINCT name) < count(*)
), badly_valued AS (
    SELECT file_id
    FROM (SELECT *, trim(value, ' ') AS text FROM landed_cells JOIN declared_columns USING (dataset, name))
    WHERE text IS NOT NULL AND NOT CASE kind
        WHEN 'VARCHAR' THEN true
        WHEN 'DATE' THEN text SIMILAR TO '\d{4}-\d\d-\d\d' AND text >= '0001' AND try_cast(text AS DATE) IS NOT NULL
        WHEN 'INTEGER' THEN text SIMILAR TO '[+-]?\d+(\.0+)?' AND try_cast(text AS INTEGER) IS NOT NULL
        ELSE text SIMILAR TO '[+-]?0*\d{1,16}(\.\d\d?0*)?'
    END
)
SELECT file_id, dataset, verdict, if(verdict = 'ok', records - 1, NULL) AS record_count
FROM (
    SELECT file_id, dataset, records,
           CASE
               WHEN dataset NOT IN (SELECT dataset FROM declared_columns) THEN 'unknown_dataset'
               WHEN content SIMILAR TO '\x{FEFF}?[\r\n]*' THEN 'empty'
               WHEN records IS NULL THEN 'bad_record'
               WHEN file_id IN (SELECT file_id FROM landed_cells WHERE name IS NULL) THEN 'bad_record'
               WHEN file_id IN (SELECT file_id FROM badly_headed) THEN 'unknown_column'
               WHEN file_id IN (SELECT file_id FROM badly_valued) THEN 'bad_value'
               ELSE 'ok'
           END AS verdict
    FROM csv_files
    LEFT JOIN (SELECT file_id, count(*) AS records FROM landed_records GROUP BY file_id) USING (file_id)
)
