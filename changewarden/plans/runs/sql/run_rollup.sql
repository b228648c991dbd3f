-- The verdict of each run's recorded steps.
SELECT run_id, verdict AS status,
    CASE verdict WHEN 'PASSED' THEN 0 WHEN 'FAILED' THEN 1 WHEN 'ABORTED' THEN 130 ELSE 2 END
        AS exit_code,
    step_count
FROM (
    SELECT run_id, count(step_no) AS step_count,
        CASE
            WHEN bool_or(step_name = 'input-check' AND status <> 'PASSED') THEN 'USAGE_ERROR'
            WHEN bool_or(step_name <> 'cleanup' AND status <> 'PASSED') THEN 'FAILED'
            WHEN ended_at IS NOT NULL AND bool_or(step_name <> 'cleanup') THEN 'PASSED'
            ELSE 'ABORTED'
        END AS verdict
    FROM runs LEFT JOIN step_outcome USING (run_id)
    GROUP BY run_id, ended_at
)
