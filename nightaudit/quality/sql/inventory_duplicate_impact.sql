WITH reports AS (
    SELECT *,
           1 = row_number() OVER (PARTITION BY hotel_id, date ORDER BY occupied_rooms DESC, available_rooms DESC)
               AS fullest,
           count(DISTINCT (occupied_rooms, available_rooms)) OVER (PARTITION BY hotel_id, date) > 1 AS conflicting
    FROM silver_room_inventory
), months AS (
    SELECT date_trunc('month', date)::DATE AS month,
           count(*) AS inventory_rows,
           count(*) FILTER (fullest) AS hotel_days,
           count(*) FILTER (fullest AND conflicting) AS conflicting_days,
           sum(occupied_rooms)::BIGINT AS occupied,
           sum(available_rooms)::BIGINT AS available,
           (sum(occupied_rooms) FILTER (fullest))::BIGINT AS occupied_once,
           (sum(available_rooms) FILTER (fullest))::BIGINT AS available_once
    FROM reports
    GROUP BY month
)
SELECT month, inventory_rows, hotel_days, conflicting_days,
       ((20000 * occupied + available) // (2 * available) * 0.0001)::DECIMAL(5, 4) AS reported_rate,
       ((20000 * occupied_once + available_once) // (2 * available_once) * 0.0001)::DECIMAL(5, 4) AS deduplicated_rate
FROM months
