-- The confirmed clean bookings, with their check-in month.
SELECT *, date_trunc('month', checkin_date)::DATE AS month FROM silver_bookings WHERE booking_status = 'Confirmed'
