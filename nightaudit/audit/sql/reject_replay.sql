WITH stored AS (
    SELECT rejected_id, if(json_valid(row_data), row_data, NULL)::JSON AS body
    FROM past_rejects
    WHERE source_table = 'bronze.bookings_raw'
), members AS (
    SELECT rejected_id, name, body ->> name AS text, json_type(body, name) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS bare
    FROM (
        SELECT *, unnest(['booking_date', 'checkin_date', 'checkout_date', 'nights', 'room_price_per_night',
                          'total_amount']) AS name
        FROM stored
    )
), misfits AS (
    SELECT rejected_id
    FROM members
    WHERE text IS NOT NULL AND CASE
        WHEN name LIKE '%date' THEN text SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(text AS DATE) IS NOT NULL
        WHEN name = 'nights' THEN bare AND try_cast(text AS INTEGER) = try_cast(text AS DECIMAL(38, 19))
        ELSE bare AND try_cast(text AS DECIMAL(18, 2)) = try_cast(text AS DECIMAL(38, 19))
    END IS NOT TRUE
), readable AS (
    SELECT rejected_id,
           trim(body ->> 'booking_id', ' ') AS booking_id,
           trim(body ->> 'hotel_id', ' ') AS hotel_id,
           lower(trim(body ->> 'city', ' ')) AS city,
           lower(trim(body ->> 'room_type', ' ')) AS room_type,
           try_cast(body ->> 'checkin_date' AS DATE) AS checkin_date,
           try_cast(body ->> 'checkout_date' AS DATE) AS checkout_date,
           try_cast(body ->> 'nights' AS INTEGER) AS nights,
           if(lower(trim(body ->> 'booking_status', ' ')) = 'cancelled', 'Cancelled', 'Confirmed') AS booking_status,
           try_cast(body ->> 'room_price_per_night' AS DECIMAL(18, 2)) AS price,
           try_cast(body ->> 'total_amount' AS DECIMAL(18, 2)) AS total_amount
    FROM stored
    WHERE json_type(body) = 'OBJECT' AND rejected_id NOT IN (SELECT rejected_id FROM misfits)
)
SELECT rejected_id,
       CASE
           WHEN booking_status IS NULL THEN 'unreadable'
           WHEN booking_id <> ''
                AND hotel_id IN (SELECT hotel_id FROM silver_hotels)
                AND city IN (SELECT lower(city) FROM allowed_cities)
                AND room_type IN (SELECT lower(room_type) FROM allowed_room_types)
                AND checkin_date IN (SELECT day FROM window_days)
                AND checkout_date >= checkin_date
                AND if(nights > 0, nights, checkout_date - checkin_date) BETWEEN 1 AND 30
                AND price BETWEEN 500 AND 100000
                AND total_amount >= 0 THEN 'accepted'
           ELSE 'still_invalid'
       END AS outcome,
       booking_id, hotel_id, booking_status, total_amount
FROM stored LEFT JOIN readable USING (rejected_id)
