SELECT coalesce(checkin_month, 'ALL') AS checkin_month, coalesce(city, 'ALL') AS city,
       coalesce(booking_channel, 'ALL') AS booking_channel, coalesce(market_segment, 'ALL') AS market_segment,
       total_bookings, total_bookings - confirmed AS cancelled_bookings,
       ((20000 * cancelled_bookings + total_bookings) // (2 * total_bookings) * 0.0001)::DECIMAL(5, 4)
           AS cancellation_rate,
       total_revenue,
       ((((200 * total_revenue)::HUGEINT + confirmed) // nullif(2 * confirmed, 0))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS adr
FROM (
    SELECT checkin_month, city, booking_channel, market_segment,
           count(*) AS total_bookings,
           count(*) FILTER (booking_status = 'Confirmed') AS confirmed,
           (sum(total_amount) FILTER (booking_status = 'Confirmed'))::DECIMAL(28, 2) AS total_revenue
    FROM (SELECT *, strftime(checkin_date, '%Y-%m') AS checkin_month FROM silver_bookings)
    GROUP BY CUBE (checkin_month, city, booking_channel, market_segment)
    HAVING count(*) > 0
)
