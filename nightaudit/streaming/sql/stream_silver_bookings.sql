SELECT * FROM silver_bookings
