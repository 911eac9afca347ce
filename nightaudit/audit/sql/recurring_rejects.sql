SELECT source_table, row_data, count(DISTINCT run_id) AS run_count, count(*) AS reject_count,
       min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at
FROM past_rejects
WHERE row_data IS NOT NULL
GROUP BY source_table, row_data
HAVING run_count >= 2
