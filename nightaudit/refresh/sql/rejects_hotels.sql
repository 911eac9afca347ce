SELECT 'silver' AS layer, 'bronze.hotels_raw' AS source_table, 'silver.hotels' AS target_table,
       'INVALID_HOTEL_FIELDS' AS reason, *
FROM hotels_raw
WHERE list_contains([
    coalesce(trim(hotel_id, ' '), '') <> '',
    lower(trim(city, ' ')) IN (SELECT lower(city) FROM allowed_cities),
    total_rooms BETWEEN 10 AND 500
], false)
