SELECT source_table, run_id, min(rejected_at) AS rejected_at, count(*) AS rejected_rows,
       quantile_disc(count(*), 0.5) OVER (PARTITION BY source_table) AS usual_rows
FROM past_rejects
GROUP BY source_table, run_id
QUALIFY rejected_rows > 3 * usual_rows
