-- The true values of what the key cardinality query estimates.
SELECT 'hotels_raw' AS dataset, count(*) AS keyed_rows, count(DISTINCT hotel_id) AS distinct_keys
FROM normalised_hotels WHERE hotel_id <> ''
UNION ALL
SELECT 'room_types_raw', count(*), count(DISTINCT room_type_id) FROM normalised_room_types WHERE room_type_id <> ''
UNION ALL
SELECT 'bookings_raw', count(*), count(DISTINCT booking_id) FROM judged_booking_rows
WHERE scope = 'table' AND booking_id <> ''
UNION ALL
SELECT 'payments_raw', count(*), count(DISTINCT payment_id) FROM normalised_payments WHERE payment_id <> ''
UNION ALL
SELECT 'room_inventory_raw', count(*), count(DISTINCT (hotel_id, date)) FROM judged_inventory_rows
WHERE hotel_id <> '' AND date IS NOT NULL
