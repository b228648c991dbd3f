-- Streaks of failed runs and the passes that ended them.
WITH attempts AS (
    SELECT run_id, repo_id, developer, started_at, status,
        first_value(CASE WHEN status = 'PASSED' THEN run_id END IGNORE NULLS) OVER (
            PARTITION BY repo_id, developer ORDER BY started_at, run_id
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        ) AS recovery_run_id
    FROM runs JOIN run_rollup USING (run_id)
    WHERE developer IS NOT NULL
)
SELECT first(a.run_id ORDER BY a.started_at, a.run_id) AS first_run_id, a.repo_id, a.developer,
    min(a.started_at) AS failed_at,
    count(*) AS failed_runs,
    recovery_run_id,
    (epoch_us(any_value(recovery.ended_at)) - epoch_us(failed_at)) // 1000 AS recovery_ms
FROM attempts AS a LEFT JOIN runs AS recovery ON recovery.run_id = recovery_run_id
WHERE status = 'FAILED'
GROUP BY a.repo_id, a.developer, recovery_run_id
