WITH missing AS (
    SELECT hotel_id, unnest((SELECT list(day) FROM window_days)) AS date FROM silver_hotels
    EXCEPT
    SELECT hotel_id, date FROM silver_room_inventory
)
SELECT hotel_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INTEGER AS gap_days
FROM (SELECT *, date - (row_number() OVER (PARTITION BY hotel_id ORDER BY date))::INTEGER AS stretch FROM missing)
GROUP BY hotel_id, stretch
