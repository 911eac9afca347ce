-- use hotels_with_feed for hotels_raw
SELECT * FROM silver_bookings
