SELECT * EXCLUDE (raw)
FROM (SELECT DISTINCT ON (hotel_id) * FROM normalised_hotels ORDER BY hotel_id, total_rooms DESC, hotel_name, city)
WHERE hotel_id <> ''
  AND total_rooms BETWEEN 10 AND 500
  AND city IN (SELECT city FROM allowed_cities)
