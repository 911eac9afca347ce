SELECT run_id, step, dataset, status, row_count, checksum[:12] AS checksum_prefix, started_at, ended_at
FROM past_run_log
WHERE step = 'load_bronze'
ORDER BY started_at DESC
