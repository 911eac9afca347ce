-- Monthly revenue within each scope, for each hotel and, where hotel_id is null, overall. Rounding is done in cents.
SELECT scope, hotel_id, month,
       count_if(booking_status = 'Confirmed')::BIGINT AS confirmed_bookings,
       count(*) - confirmed_bookings AS cancelled_bookings,
       count(*) AS total_bookings,
       sum(if(booking_status = 'Confirmed', total_amount, NULL))::DECIMAL(28, 2) AS total_revenue,
       ((((200 * total_revenue)::HUGEINT + confirmed_bookings) // nullif(2 * confirmed_bookings, 0))::BIGINT
        * 0.01)::DECIMAL(18, 2) AS adr
FROM (SELECT *, date_trunc('month', checkin_date)::DATE AS month FROM winning_bookings WHERE valid)
GROUP BY scope, month, ROLLUP (hotel_id)
