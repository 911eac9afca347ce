SELECT message_id, received_at, booking_id, hotel_id, 'INVALID_BOOKING_OR_FK' AS reason
FROM faulty_booking_rows
WHERE message_id IS NOT NULL
