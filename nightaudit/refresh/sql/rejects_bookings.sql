SELECT 'silver' AS layer, 'bronze.bookings_raw' AS source_table, 'silver.bookings' AS target_table,
       'INVALID_BOOKING_OR_FK' AS reason, * EXCLUDE (message_id, sent_at, received_at)
FROM faulty_booking_rows
WHERE message_id IS NULL
