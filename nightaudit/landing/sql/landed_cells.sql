-- Every field of every data record under its header name, which is null beyond the end of the header.
SELECT file_id, cells.dataset, cells.record_no, place, header.fields[place] AS name,
       if(cell IN (SELECT token FROM null_tokens), NULL, cell) AS value
FROM (
    SELECT file_id, dataset, record_no, unnest(fields) AS cell, generate_subscripts(fields, 1) AS place
    FROM landed_records
    WHERE record_no > 1
) cells
JOIN (SELECT file_id, fields FROM landed_records WHERE record_no = 1) header USING (file_id)
