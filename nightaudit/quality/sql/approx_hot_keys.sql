WITH ids (dataset, column_name, id) AS (
    SELECT 'bookings_raw', 'hotel_id', hotel_id FROM bookings_raw
    UNION ALL SELECT 'bookings_raw', 'booking_id', booking_id FROM bookings_raw
    UNION ALL SELECT 'payments_raw', 'booking_id', booking_id FROM payments_raw
)
SELECT *
FROM (
    SELECT dataset, column_name, coalesce(trim(id, ' '), '') AS key_value, count(*) AS estimated_rows
    FROM ids
    GROUP BY ALL
)
QUALIFY 500 * estimated_rows >= sum(estimated_rows) OVER (PARTITION BY dataset, column_name)
