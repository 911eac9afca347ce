WITH stays AS (
    SELECT *
    FROM winning_bookings
    WHERE scope = 'table'
      AND city IN (SELECT city FROM allowed_cities)
      AND room_type IN (SELECT room_type FROM allowed_room_types)
      AND checkin_date IN (SELECT day FROM window_days)
      AND checkout_date >= checkin_date
      AND nights BETWEEN 1 AND 30
      AND room_price_per_night BETWEEN 500 AND 100000
      AND total_amount >= 0
), counts AS (
    SELECT *
    FROM judged_inventory_rows
    WHERE date IN (SELECT day FROM window_days)
      AND available_rooms BETWEEN 1 AND 1000
      AND occupied_rooms BETWEEN 0 AND available_rooms
)
SELECT hotel_id,
       (SELECT count(*) FROM stays WHERE stays.hotel_id = dropped.hotel_id) AS lost_bookings,
       (SELECT coalesce(sum(total_amount), 0) FROM stays
        WHERE stays.hotel_id = dropped.hotel_id AND booking_status = 'Confirmed')::DECIMAL(28, 2) AS lost_revenue,
       (SELECT count(*) FROM stays JOIN sound_payments USING (booking_id)
        WHERE stays.hotel_id = dropped.hotel_id) AS lost_payments,
       (SELECT count(*) FROM counts WHERE counts.hotel_id = dropped.hotel_id) AS lost_inventory_rows
FROM (SELECT hotel_id FROM normalised_hotels WHERE hotel_id <> '' EXCEPT SELECT hotel_id FROM silver_hotels) dropped
