SELECT * EXCLUDE (raw)
FROM (
    SELECT DISTINCT ON (room_type_id) *
    FROM normalised_room_types
    ORDER BY room_type_id, base_rate DESC, hotel_id, room_type
)
WHERE room_type_id <> ''
  AND hotel_id IN (SELECT hotel_id FROM silver_hotels)
  AND room_type IN (SELECT room_type FROM allowed_room_types)
  AND base_rate BETWEEN 1000 AND 50000
