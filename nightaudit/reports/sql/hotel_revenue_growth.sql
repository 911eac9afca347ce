WITH calendar AS (
    SELECT hotel_id, unnest((SELECT list(DISTINCT date_trunc('month', day)::DATE) FROM window_days)) AS month
    FROM silver_hotels
)
SELECT *,
       (sum(revenue) OVER months)::DECIMAL(28, 2) AS revenue_to_date,
       (revenue - lag(revenue) OVER months)::DOUBLE / nullif(lag(revenue) OVER months, 0)::DOUBLE AS growth_rate
FROM (
    SELECT hotel_id, month, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM calendar LEFT JOIN confirmed_stays USING (hotel_id, month)
    GROUP BY ALL
)
WINDOW months AS (PARTITION BY hotel_id ORDER BY month)
