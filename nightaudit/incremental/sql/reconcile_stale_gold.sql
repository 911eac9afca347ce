SELECT *, (silver_value - gold_value)::DECIMAL(28, 2) AS diff
FROM (
    SELECT month, check_name,
           coalesce(max(value) FILTER (scope = 'both'), 0) AS silver_value,
           coalesce(max(value) FILTER (scope = 'table'), 0) AS gold_value
    FROM (
        SELECT scope, month,
               unnest(['revenue_check', 'booking_count_check']) AS check_name,
               unnest([total_revenue, total_bookings::DECIMAL(28, 2)]) AS value
        FROM revenue_by_scope
        WHERE hotel_id IS NULL AND scope <> 'feed'
    )
    GROUP BY month, check_name
)
