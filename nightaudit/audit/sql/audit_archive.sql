WITH runs AS (
    SELECT run_id, count(rejected_id) AS rejects, count(step) AS events,
           (greatest(max(rejected_at), max(started_at), max(ended_at)) < TIMESTAMP '2026-06-01') IS TRUE AS is_old
    FROM (SELECT * FROM past_rejects UNION ALL BY NAME SELECT * FROM past_run_log)
    GROUP BY run_id
)
SELECT run_id, if(is_old, 0, rejects) AS live_rejects, if(is_old, rejects, 0) AS archived_rejects,
       if(is_old, 0, events) AS live_events, if(is_old, events, 0) AS archived_events
FROM runs
