SELECT *,
       ((20000 * occupied_rooms + available_rooms) // (2 * available_rooms) * 0.0001)::DECIMAL(5, 4) AS occupancy_rate
FROM (
    SELECT city, date_trunc('week', date)::DATE AS week_start,
           sum(occupied_rooms)::BIGINT AS occupied_rooms, sum(available_rooms)::BIGINT AS available_rooms
    FROM silver_room_inventory JOIN silver_hotels USING (hotel_id)
    GROUP BY ALL
)
