-- The step that stopped each failed run.
SELECT run_id, repo_id, step_no, step_name, status AS step_status, error,
    position - 1 AS steps_before
FROM scrubbed_steps LEFT JOIN runs USING (run_id)
WHERE step_name <> 'cleanup' AND status <> 'PASSED'
QUALIFY step_no = min(step_no) OVER (PARTITION BY run_id)
