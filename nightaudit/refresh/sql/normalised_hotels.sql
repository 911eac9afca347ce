-- Every raw hotel row with cleaned values, and the raw row itself.
SELECT trim(hotel_id, ' ') AS hotel_id,
       nullif(trim(hotel_name, ' '), '') AS hotel_name,
       nullif(upper(trim(city, ' ')[:1]) || lower(trim(city, ' ')[2:]), '') AS city,
       total_rooms,
       sent AS raw
FROM hotels_raw sent
