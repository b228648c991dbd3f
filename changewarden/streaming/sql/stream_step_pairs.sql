-- The start and finish of each step.
SELECT run_id, step_name,
    min(event_at) FILTER (NOT done) AS started_at,
    min(event_at) FILTER (done) AS finished_at,
    CASE first(failed ORDER BY event_at, failed DESC) FILTER (done)
        WHEN true THEN 'FAILED' WHEN false THEN 'OK' ELSE 'OPEN'
    END AS outcome,
    (epoch_us(finished_at) - epoch_us(started_at)) // 1000 AS duration_ms
FROM timely_events
GROUP BY run_id, step_name
