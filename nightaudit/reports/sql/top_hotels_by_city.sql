SELECT city, month, revenue_rank, hotel_id, total_revenue,
       ((((2000000 * total_revenue)::HUGEINT + city_cents) // nullif(2 * city_cents, 0))::BIGINT
        * 0.0001)::DECIMAL(5, 4) AS city_share
FROM (
    SELECT *,
           (row_number() OVER (PARTITION BY city, month ORDER BY total_revenue DESC, hotel_id))::INTEGER
               AS revenue_rank,
           sum((100 * total_revenue)::HUGEINT) OVER (PARTITION BY city, month) AS city_cents
    FROM (SELECT hotel_id, month, sum(total_amount)::DECIMAL(28, 2) AS total_revenue FROM confirmed_stays GROUP BY ALL)
    JOIN silver_hotels USING (hotel_id)
)
WHERE revenue_rank <= 5
