-- Every raw room type row with cleaned values, and the raw row itself.
SELECT trim(room_type_id, ' ') AS room_type_id,
       trim(hotel_id, ' ') AS hotel_id,
       nullif(upper(trim(room_type, ' ')[:1]) || lower(trim(room_type, ' ')[2:]), '') AS room_type,
       base_rate,
       sent AS raw
FROM room_types_raw sent
