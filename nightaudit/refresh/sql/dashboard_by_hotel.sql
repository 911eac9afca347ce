-- The dashboard for each hotel and, where hotel_id is null, overall.
SELECT hotel_id, month, total_bookings, confirmed_bookings, cancelled_bookings,
       ((20000 * cancelled_bookings + total_bookings) // (2 * total_bookings) * 0.0001)::DECIMAL(5, 4)
           AS cancellation_rate,
       total_revenue, adr, occupancy_rate,
       round(adr::DECIMAL(28, 2) * occupancy_rate, 2)::DECIMAL(18, 2) AS revpar
FROM (
    SELECT *, (
        SELECT occupancy_rate
        FROM occupancy_by_hotel rooms
        WHERE rooms.month = earned.month AND rooms.hotel_id IS NOT DISTINCT FROM earned.hotel_id
    ) AS occupancy_rate
    FROM revenue_by_scope earned
    WHERE scope = 'table'
)
