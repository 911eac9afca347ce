SELECT nullif(booking_id, '') AS booking_id, nullif(sent.hotel_id, '') AS hotel_id,
       nullif(booking_channel, '') AS booking_channel, checkin_date, total_amount,
       (SELECT hotel_name FROM silver_hotels clean WHERE clean.hotel_id = trim(sent.hotel_id, ' ')) AS hotel_name
FROM bookings_raw sent
