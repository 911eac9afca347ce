SELECT hotel_id, month, days_before,
       count(*) FILTER (lead_days >= days_before) AS bookings_held,
       coalesce(sum(total_amount) FILTER (lead_days >= days_before), 0)::DECIMAL(28, 2) AS revenue_held,
       ((20000 * bookings_held + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(5, 4) AS share_held
FROM (
    SELECT *, checkin_date - booking_date AS lead_days, unnest([90, 60, 30, 14, 7, 0]) AS days_before
    FROM confirmed_stays
    WHERE booking_date IS NOT NULL
)
GROUP BY hotel_id, month, days_before
