-- Every booking row of either source with cleaned values, whether they are valid, and the raw row itself.
-- A row comes once under its own scope, 'table' or 'feed', and once more under the scope 'both'.
WITH sent AS (
    SELECT *, 'table' AS origin FROM bookings_raw
    UNION ALL
    SELECT * EXCLUDE (message_id, sent_at, received_at), 'feed' FROM booking_feed
), tidied AS (
    SELECT * EXCLUDE (origin) REPLACE (
               trim(booking_id, ' ') AS booking_id,
               trim(hotel_id, ' ') AS hotel_id,
               nullif(upper(trim(city, ' ')[:1]) || lower(trim(city, ' ')[2:]), '') AS city,
               nullif(upper(trim(room_type, ' ')[:1]) || lower(trim(room_type, ' ')[2:]), '') AS room_type,
               if(nights > 0, nights, date_diff('day', checkin_date, checkout_date))::INTEGER AS nights,
               CASE lower(trim(booking_channel, ' '))
                   WHEN 'ota' THEN 'OTA'
                   WHEN 'online travel agents' THEN 'OTA'
                   WHEN 'direct' THEN 'Direct'
                   WHEN 'corporate' THEN 'Corporate'
                   ELSE 'Other'
               END AS booking_channel,
               CASE lower(trim(market_segment, ' '))
                   WHEN 'corporate' THEN 'Corporate'
                   WHEN 'group' THEN 'Group'
                   ELSE 'Leisure'
               END AS market_segment,
               if(lower(trim(booking_status, ' ')) = 'cancelled', 'Cancelled', 'Confirmed') AS booking_status
           ),
           sent AS raw,
           unnest([origin, 'both']) AS scope
    FROM sent
)
SELECT *,
       (booking_id <> ''
        AND hotel_id IN (SELECT hotel_id FROM silver_hotels)
        AND city IN (SELECT city FROM allowed_cities)
        AND room_type IN (SELECT room_type FROM allowed_room_types)
        AND checkin_date IN (SELECT day FROM window_days)
        AND checkout_date >= checkin_date
        AND nights BETWEEN 1 AND 30
        AND room_price_per_night BETWEEN 500 AND 100000
        AND total_amount >= 0) IS TRUE AS valid
FROM tidied
