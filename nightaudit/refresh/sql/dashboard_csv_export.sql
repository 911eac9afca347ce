SELECT (row_number() OVER (ORDER BY month))::INTEGER AS record_no, * FROM gold_dashboard_monthly
