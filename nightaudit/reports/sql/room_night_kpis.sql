SELECT month, rooms_sold, room_revenue,
       ((((200 * room_revenue)::HUGEINT + rooms_sold) // (2 * rooms_sold))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS nightly_rate,
       available_rooms,
       (((20000 * rooms_sold + available_rooms) // (2 * available_rooms)) * 0.0001)::DECIMAL(18, 4) AS occupancy_rate,
       ((((200 * room_revenue)::HUGEINT + available_rooms) // (2 * available_rooms))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS nightly_revpar,
       supply.occupancy_rate AS reported_occupancy
FROM (
    SELECT date_trunc('month', stay_date)::DATE AS month,
           sum(rooms_sold)::BIGINT AS rooms_sold, sum(room_revenue)::DECIMAL(28, 2) AS room_revenue
    FROM stay_night_revenue
    GROUP BY month
)
LEFT JOIN gold_monthly_occupancy supply USING (month)
