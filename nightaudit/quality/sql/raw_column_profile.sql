WITH sent (dataset, body) AS (
    SELECT 'hotels_raw', to_json(r) FROM hotels_raw r
    UNION ALL SELECT 'room_types_raw', to_json(r) FROM room_types_raw r
    UNION ALL SELECT 'bookings_raw', to_json(r) FROM bookings_raw r
    UNION ALL SELECT 'payments_raw', to_json(r) FROM payments_raw r
    UNION ALL SELECT 'room_inventory_raw', to_json(r) FROM room_inventory_raw r
)
SELECT dataset, name AS column_name,
       count(body) AS row_count,
       count(body) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(kind = 'VARCHAR', count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
       if(kind = 'VARCHAR', count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')), NULL)
           AS padded_count,
       if(kind = 'VARCHAR', max(length(value)), NULL)::INTEGER AS max_length
FROM (SELECT *, body ->> name AS value FROM declared_columns LEFT JOIN sent USING (dataset))
GROUP BY dataset, name, kind
