WITH moments AS (
    SELECT step, dataset, started_at, count(*) AS failures,
           started_at > lag(started_at) OVER (PARTITION BY step, dataset ORDER BY started_at) + INTERVAL 10 MINUTES
               AS opens
    FROM past_run_log
    WHERE status = 'failed' AND started_at IS NOT NULL
    GROUP BY step, dataset, started_at
)
SELECT step, dataset, min(started_at) AS first_failed_at, max(started_at) AS last_failed_at,
       sum(failures)::BIGINT AS failures
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY step, dataset ORDER BY started_at) AS incident FROM moments)
GROUP BY step, dataset, incident
