SELECT booking_channel, market_segment,
       CASE
           WHEN lead_days < 0 THEN 'negative'
           WHEN lead_days BETWEEN 0 AND 7 THEN '0-7'
           WHEN lead_days BETWEEN 8 AND 30 THEN '8-30'
           WHEN lead_days BETWEEN 31 AND 90 THEN '31-90'
           WHEN lead_days >= 91 THEN '91+'
           ELSE 'unknown'
       END AS lead_band,
       count(*) AS total_bookings,
       count(*) FILTER (booking_status = 'Cancelled') AS cancelled_bookings,
       coalesce(sum(total_amount) FILTER (booking_status = 'Cancelled'), 0)::DECIMAL(28, 2) AS cancelled_amount,
       ((20000 * cancelled_bookings + total_bookings) // (2 * total_bookings) * 0.0001)::DECIMAL(5, 4)
           AS cancellation_rate
FROM (SELECT *, checkin_date - booking_date AS lead_days FROM silver_bookings)
GROUP BY booking_channel, market_segment, lead_band
