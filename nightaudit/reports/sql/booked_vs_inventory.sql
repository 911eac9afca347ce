SELECT hotel_id, stay_date, available_rooms, coalesce(rooms_sold, 0) AS rooms_booked,
       greatest(rooms_booked - available_rooms, 0) AS overbooked_by
FROM (
    SELECT hotel_id, date AS stay_date, max(available_rooms) AS available_rooms FROM silver_room_inventory GROUP BY ALL
)
LEFT JOIN stay_night_revenue USING (hotel_id, stay_date)
