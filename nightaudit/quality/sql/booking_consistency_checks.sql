SELECT booking_id, hotel_id,
       stay.city <> hotel.city AS city_mismatch,
       nights <> checkout_date - checkin_date AS nights_mismatch,
       total_amount <> nights * room_price_per_night AS amount_mismatch,
       (booking_date > checkin_date) IS TRUE AS booked_after_checkin,
       (total_amount - nights * room_price_per_night)::DECIMAL(28, 2) AS amount_gap
FROM silver_bookings stay JOIN silver_hotels hotel USING (hotel_id)
WHERE city_mismatch OR nights_mismatch OR amount_mismatch OR booked_after_checkin
