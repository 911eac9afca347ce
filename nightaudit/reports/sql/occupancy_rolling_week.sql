SELECT DISTINCT hotel_id, date,
       ((20000 * occupied + available) // (2 * available) * 0.0001)::DECIMAL(5, 4) AS occupancy_rate,
       ((20000 * occupied_7d + available_7d) // (2 * available_7d) * 0.0001)::DECIMAL(5, 4) AS occupancy_7d,
       days_reported
FROM (
    SELECT hotel_id, date,
           (sum(occupied_rooms) OVER one_day)::BIGINT AS occupied,
           (sum(available_rooms) OVER one_day)::BIGINT AS available,
           (sum(occupied_rooms) OVER seven_days)::BIGINT AS occupied_7d,
           (sum(available_rooms) OVER seven_days)::BIGINT AS available_7d,
           (count(DISTINCT date) OVER seven_days)::INTEGER AS days_reported
    FROM silver_room_inventory
    WINDOW one_day AS (PARTITION BY hotel_id, date),
           seven_days AS (PARTITION BY hotel_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
)
