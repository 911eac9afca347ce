SELECT month,
       unnest(['total_bookings', 'total_revenue', 'adr']) AS metric,
       unnest([total_bookings::DECIMAL(28, 2), total_revenue, adr]) AS value
FROM gold_dashboard_monthly
ORDER BY metric, month
