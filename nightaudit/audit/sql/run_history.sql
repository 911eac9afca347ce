SELECT run_id, step, dataset, status, message, started_at FROM past_run_log ORDER BY started_at DESC
