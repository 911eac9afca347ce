SELECT hotel_id, room_type, count(*) AS bookings, sum(nights)::BIGINT AS room_nights,
       (((200 * sum(room_price_per_night * nights))::BIGINT + room_nights) // (2 * room_nights) * 0.01)::DECIMAL(18, 2)
           AS achieved_rate,
       base_rate,
       if(base_rate IS NULL, NULL, count(*) FILTER (room_price_per_night < base_rate)) AS below_base,
       (achieved_rate - base_rate)::DECIMAL(18, 2) AS rate_gap
FROM confirmed_stays
LEFT JOIN (SELECT hotel_id, room_type, max(base_rate) AS base_rate FROM silver_room_types GROUP BY ALL)
    USING (hotel_id, room_type)
GROUP BY hotel_id, room_type, base_rate
