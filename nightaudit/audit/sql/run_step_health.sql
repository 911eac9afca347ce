SELECT step, dataset, events, failures,
       ((20000 * failures + events) // (2 * events) * 0.0001)::DECIMAL(5, 4) AS failure_rate,
       last_success_at,
       durations[(len(durations) + 1) // 2] AS median_micros,
       durations[(95 * len(durations) + 99) // 100] AS p95_micros
FROM (
    SELECT step, dataset, count(*) AS events, count(*) FILTER (status = 'failed') AS failures,
           max(started_at) FILTER (status = 'success') AS last_success_at,
           list_sort(list(epoch_us(ended_at) - epoch_us(started_at))
                     FILTER (status = 'success' AND ended_at >= started_at)) AS durations
    FROM (SELECT DISTINCT * FROM past_run_log)
    GROUP BY step, dataset
)
