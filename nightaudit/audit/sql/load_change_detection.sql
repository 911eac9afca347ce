SELECT *, max(started_at) FILTER (unchanged IS NOT TRUE) OVER (
              PARTITION BY dataset ORDER BY started_at, run_id, checksum, row_count
          ) AS same_since
FROM (
    SELECT *, row_count - lag(row_count) OVER loads AS row_change, checksum = lag(checksum) OVER loads AS unchanged
    FROM (
        SELECT DISTINCT dataset, started_at, run_id, checksum, row_count
        FROM past_run_log
        WHERE step = 'load_bronze' AND status = 'success'
          AND started_at IS NOT NULL AND checksum IS NOT NULL AND row_count IS NOT NULL
    )
    WINDOW loads AS (PARTITION BY dataset ORDER BY started_at, run_id, checksum, row_count)
)
