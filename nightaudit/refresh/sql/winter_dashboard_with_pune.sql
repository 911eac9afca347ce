-- use cities_with_pune for allowed_cities
-- use winter_days for window_days
SELECT * FROM gold_dashboard_monthly
