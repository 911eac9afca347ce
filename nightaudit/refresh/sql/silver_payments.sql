SELECT * FROM sound_payments WHERE booking_id IN (SELECT booking_id FROM silver_bookings)
