-- Every raw inventory row with a trimmed id, whether it is valid, and the raw row itself.
SELECT * REPLACE (trim(hotel_id, ' ') AS hotel_id),
       sent AS raw,
       (trim(sent.hotel_id, ' ') IN (SELECT hotel_id FROM silver_hotels)
        AND date IN (SELECT day FROM window_days)
        AND available_rooms BETWEEN 1 AND 1000
        AND occupied_rooms BETWEEN 0 AND available_rooms) IS TRUE AS valid
FROM room_inventory_raw sent
