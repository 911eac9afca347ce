WITH outcomes AS (
    SELECT [
        (booking_id <> '') IS TRUE,
        (hotel_id IN (SELECT hotel_id FROM silver_hotels)) IS TRUE,
        city IN (SELECT city FROM allowed_cities),
        room_type IN (SELECT room_type FROM allowed_room_types),
        checkin_date IN (SELECT day FROM window_days),
        checkout_date >= checkin_date,
        nights BETWEEN 1 AND 30,
        room_price_per_night BETWEEN 500 AND 100000,
        total_amount >= 0
    ] AS results
    FROM judged_booking_rows
    WHERE scope = 'table'
), named AS (
    SELECT unnest(['booking_id', 'hotel', 'city', 'room_type', 'checkin_window', 'date_order', 'nights', 'price',
                   'total_amount']) AS rule_name,
           unnest(range(9)) AS place
)
SELECT rule_name,
       count(passes) FILTER (result) AS passed_rows,
       count(passes) FILTER (NOT result) AS failed_rows,
       count(passes) FILTER (result IS NULL) AS unknown_rows,
       count(passes) FILTER (result IS NOT TRUE AND passes = 8) AS sole_blocker_rows
FROM named
LEFT JOIN (
    SELECT unnest(results) AS result, unnest(range(9)) AS place, len(list_filter(results, lambda ok: ok)) AS passes
    FROM outcomes
) USING (place)
GROUP BY rule_name
