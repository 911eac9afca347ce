WITH sides (check_name, silver_value, gold_value) AS (
    VALUES ('revenue_check',
            (SELECT sum(total_amount) FROM silver_bookings WHERE booking_status = 'Confirmed')::DECIMAL(28, 2),
            (SELECT sum(total_revenue) FROM gold_monthly_revenue)::DECIMAL(28, 2)),
           ('booking_count_check',
            (SELECT count(*) FROM silver_bookings)::DECIMAL(28, 2),
            (SELECT sum(total_bookings) FROM gold_monthly_revenue)::DECIMAL(28, 2))
)
SELECT *, (silver_value - gold_value)::DECIMAL(28, 2) AS diff FROM sides
