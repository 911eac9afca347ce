-- The version of each booking that counts within each scope, valid or not.
SELECT * EXCLUDE (raw)
FROM judged_booking_rows
WHERE booking_id <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY scope, booking_id
    ORDER BY booking_date DESC, hotel_id, city, room_type, checkin_date, checkout_date, nights,
             booking_channel, market_segment, booking_status, room_price_per_night, total_amount
)
