-- The booking rows of either source that are quarantined. Only the feed's have a message id.
SELECT *
FROM (SELECT * FROM bookings_raw UNION ALL BY NAME SELECT * FROM booking_feed)
WHERE list_contains([
    (trim(hotel_id, ' ') IN (SELECT hotel_id FROM silver_hotels)) IS TRUE,
    coalesce(trim(booking_id, ' '), '') <> '',
    lower(trim(city, ' ')) IN (SELECT lower(city) FROM allowed_cities),
    lower(trim(room_type, ' ')) IN (SELECT lower(room_type) FROM allowed_room_types),
    lower(trim(booking_status, ' ')) IN ('confirmed', 'cancelled'),
    checkin_date IN (SELECT day FROM window_days),
    checkout_date >= checkin_date,
    room_price_per_night >= 500,
    total_amount >= 0
], false)
