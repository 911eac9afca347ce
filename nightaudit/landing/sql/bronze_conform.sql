SELECT file_id,
       max(value) FILTER (name = 'booking_id') AS booking_id,
       max(value) FILTER (name = 'hotel_id') AS hotel_id,
       max(value) FILTER (name = 'city') AS city,
       max(value) FILTER (name = 'room_type') AS room_type,
       (max(value) FILTER (name = 'booking_date'))::DATE AS booking_date,
       (max(value) FILTER (name = 'checkin_date'))::DATE AS checkin_date,
       (max(value) FILTER (name = 'checkout_date'))::DATE AS checkout_date,
       (max(value) FILTER (name = 'nights'))::INTEGER AS nights,
       max(value) FILTER (name = 'booking_channel') AS booking_channel,
       max(value) FILTER (name = 'market_segment') AS market_segment,
       max(value) FILTER (name = 'booking_status') AS booking_status,
       (max(value) FILTER (name = 'room_price_per_night'))::DECIMAL(18, 2) AS room_price_per_night,
       (max(value) FILTER (name = 'total_amount'))::DECIMAL(18, 2) AS total_amount
FROM landed_cells
WHERE file_id IN (SELECT file_id FROM csv_file_validation WHERE dataset = 'bookings_raw' AND verdict = 'ok')
GROUP BY file_id, record_no
