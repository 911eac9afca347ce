SELECT file_id,
       first(value ORDER BY place) FILTER (name = 'hotel_id') AS hotel_id,
       first(value ORDER BY place) FILTER (name = 'hotel_name') AS hotel_name,
       first(value ORDER BY place) FILTER (name = 'city') AS city,
       first(value ORDER BY place) FILTER (name = 'total_rooms') AS total_rooms
FROM landed_cells
WHERE dataset = 'hotels_raw' AND file_id NOT IN (SELECT file_id FROM landed_cells WHERE name IS NULL)
GROUP BY file_id, record_no
