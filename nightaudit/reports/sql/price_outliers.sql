SELECT booking_id, hotel_id, room_type, room_price_per_night, lower_quartile, upper_quartile
FROM silver_bookings
JOIN (
    SELECT hotel_id, room_type,
           list_sort(list(room_price_per_night))[(count(*) + 3) // 4] AS lower_quartile,
           list_sort(list(room_price_per_night))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM silver_bookings
    GROUP BY hotel_id, room_type
    HAVING count(*) >= 8
) USING (hotel_id, room_type)
WHERE room_price_per_night < lower_quartile - 3 * (upper_quartile - lower_quartile)
   OR room_price_per_night > upper_quartile + 3 * (upper_quartile - lower_quartile)
