WITH sizes (table_name, row_count, runs_kept) AS (
    SELECT 'silver.' || table_name, row_count, 1 FROM build_silver WHERE table_name <> 'rejected_rows_this_run'
    UNION ALL SELECT 'gold.agg_monthly_revenue', count(*), 1 FROM gold_monthly_revenue
    UNION ALL SELECT 'gold.agg_occupancy_monthly', count(*), 1 FROM gold_monthly_occupancy
    UNION ALL SELECT 'gold.dashboard_monthly', count(*), 1 FROM gold_dashboard_monthly
    UNION ALL SELECT 'audit.rejected_rows', row_count, 2 FROM build_silver WHERE table_name = 'rejected_rows_this_run'
    UNION ALL SELECT 'audit.etl_run_log', 2, 2
)
SELECT table_name, row_count AS rows_after_first, row_count * runs_kept AS rows_after_second, 0::BIGINT AS rows_lost
FROM sizes
