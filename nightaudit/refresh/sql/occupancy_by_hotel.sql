-- Monthly occupancy for each hotel and, where hotel_id is null, overall.
SELECT *,
       ((20000 * occupied_rooms + available_rooms) // (2 * available_rooms) * 0.0001)::DECIMAL(5, 4) AS occupancy_rate
FROM (
    SELECT hotel_id, month,
           sum(occupied_rooms)::BIGINT AS occupied_rooms, sum(available_rooms)::BIGINT AS available_rooms
    FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM silver_room_inventory)
    GROUP BY month, ROLLUP (hotel_id)
)
