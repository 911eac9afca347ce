WITH pointers (dataset, parent, id) AS (
    SELECT 'room_types_raw', 'hotel', hotel_id FROM room_types_raw
    UNION ALL SELECT 'bookings_raw', 'hotel', hotel_id FROM bookings_raw
    UNION ALL SELECT 'room_inventory_raw', 'hotel', hotel_id FROM room_inventory_raw
    UNION ALL SELECT 'payments_raw', 'booking', booking_id FROM payments_raw
), kept (parent, parent_key) AS (
    SELECT 'hotel', hotel_id FROM silver_hotels UNION SELECT 'booking', booking_id FROM silver_bookings
), sent (parent, parent_key, was_sent) AS (
    SELECT 'hotel', trim(hotel_id, ' '), true FROM hotels_raw
    UNION SELECT 'booking', trim(booking_id, ' '), true FROM bookings_raw
)
SELECT dataset, parent_key,
       CASE WHEN parent_key = '' THEN 'no_key' WHEN was_sent THEN 'parent_dropped' ELSE 'parent_unknown' END AS cause,
       count(*) AS orphan_rows
FROM (SELECT *, coalesce(trim(id, ' '), '') AS parent_key FROM pointers)
ANTI JOIN kept USING (parent, parent_key)
LEFT JOIN sent USING (parent, parent_key)
GROUP BY ALL
