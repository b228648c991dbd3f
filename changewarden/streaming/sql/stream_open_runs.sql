-- The runs whose cleanup has not finished.
SELECT run_id, min(event_at) AS first_event_at, max(event_at) AS last_event_at,
    count(DISTINCT step_name) FILTER (done) AS finished_steps,
    CASE
        WHEN last_event_at + INTERVAL 30 MINUTE < (SELECT max(event_at) FROM step_events) THEN 'stale'
        ELSE 'open'
    END AS run_state
FROM step_events
GROUP BY run_id
HAVING NOT bool_or(step_name = 'cleanup' AND done)
