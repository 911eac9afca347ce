WITH sourced AS (
    SELECT * EXCLUDE (raw, scope, valid),
           bool_or(lower(trim(raw.booking_status, ' ')) IN ('confirmed', 'cancelled')) IS NOT TRUE AS defaulted,
           bool_or(raw.nights > 0) IS NOT TRUE AS repaired
    FROM judged_booking_rows
    WHERE scope = 'table' AND valid
    GROUP BY ALL
)
SELECT date_trunc('month', checkin_date)::DATE AS month,
       count(*) AS total_bookings,
       count(*) FILTER (defaulted) AS status_defaulted,
       count(*) FILTER (repaired) AS nights_repaired,
       coalesce(sum(total_amount) FILTER (defaulted), 0)::DECIMAL(28, 2) AS defaulted_revenue,
       coalesce(sum(total_amount) FILTER (NOT defaulted AND booking_status = 'Confirmed'), 0)::DECIMAL(28, 2)
           AS stated_revenue
FROM (SELECT * REPLACE (coalesce(booking_date, '-infinity') AS booking_date) FROM sourced)
NATURAL JOIN (SELECT * REPLACE (coalesce(booking_date, '-infinity') AS booking_date) FROM silver_bookings)
GROUP BY month
