WITH days AS (
    SELECT DISTINCT ON (booking_id, booking_date)
           booking_id, booking_date, struct_pack(hotel_id, checkin_date, nights, booking_status, total_amount) AS state
    FROM judged_booking_rows
    WHERE scope = 'both' AND booking_id <> '' AND booking_date IS NOT NULL
    ORDER BY booking_id, booking_date, hotel_id, city, room_type, checkin_date, checkout_date, nights,
             booking_channel, market_segment, booking_status, room_price_per_night, total_amount
), changes AS (
    SELECT * FROM days QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY booking_id ORDER BY booking_date)
)
SELECT booking_id, (row_number() OVER life)::INTEGER AS version_no, booking_date AS valid_from,
       lead(booking_date) OVER life AS valid_to, state.*
FROM changes
WINDOW life AS (PARTITION BY booking_id ORDER BY booking_date)
