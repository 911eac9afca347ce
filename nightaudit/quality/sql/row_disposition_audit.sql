WITH hotel_rows AS (
    SELECT *, raw::JSON IN (
        SELECT struct_pack(hotel_id, hotel_name, city, total_rooms)::JSON FROM rejects_hotels
    ) AS rejected
    FROM normalised_hotels
), room_type_rows AS (
    SELECT *, raw::JSON IN (
        SELECT struct_pack(room_type_id, hotel_id, room_type, base_rate)::JSON FROM rejects_room_types
    ) AS rejected
    FROM normalised_room_types
), booking_rows AS (
    SELECT *, raw::JSON IN (
        SELECT sent::JSON
        FROM (
            SELECT * EXCLUDE (layer, source_table, target_table, reason), 'table' AS origin FROM rejects_bookings
        ) sent
    ) AS rejected
    FROM judged_booking_rows
    WHERE scope = 'table'
), payment_rows AS (
    SELECT *, raw::JSON IN (
        SELECT struct_pack(payment_id, booking_id, payment_status, paid_amount, payment_date)::JSON
        FROM rejects_payments
    ) AS rejected
    FROM normalised_payments
), ranked (dataset, id, rejected, survives, place) AS (
    SELECT 'hotels_raw', hotel_id, rejected, hotel_id IN (SELECT hotel_id FROM silver_hotels),
           row_number() OVER (PARTITION BY hotel_id ORDER BY total_rooms DESC, hotel_name, city, rejected)
    FROM hotel_rows
    UNION ALL
    SELECT 'room_types_raw', room_type_id, rejected, room_type_id IN (SELECT room_type_id FROM silver_room_types),
           row_number() OVER (PARTITION BY room_type_id ORDER BY base_rate DESC, hotel_id, room_type, rejected)
    FROM room_type_rows
    UNION ALL
    SELECT 'bookings_raw', booking_id, rejected, valid,
           row_number() OVER (
               PARTITION BY booking_id
               ORDER BY booking_date DESC, hotel_id, city, room_type, checkin_date, checkout_date, nights,
                        booking_channel, market_segment, booking_status, room_price_per_night, total_amount, rejected
           )
    FROM booking_rows
    UNION ALL
    SELECT 'payments_raw', payment_id, rejected, payment_id IN (SELECT payment_id FROM silver_payments),
           row_number() OVER (
               PARTITION BY payment_id ORDER BY payment_date DESC, booking_id, payment_status, paid_amount, rejected
           )
    FROM payment_rows
    UNION ALL
    SELECT 'room_inventory_raw', 'any',
           raw::JSON IN (
               SELECT struct_pack(hotel_id, date, available_rooms, occupied_rooms)::JSON FROM rejects_room_inventory
           ),
           valid, 1
    FROM judged_inventory_rows
)
SELECT dataset,
       CASE
           WHEN coalesce(id, '') = '' THEN 'no_key'
           WHEN place > 1 THEN 'lost_duplicate'
           WHEN survives THEN 'kept'
           ELSE 'invalid'
       END AS fate,
       rejected,
       count(*) AS row_count
FROM ranked
GROUP BY ALL
