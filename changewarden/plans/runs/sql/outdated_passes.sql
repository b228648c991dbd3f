-- The runs that recorded a pass but do not pass on the present evidence.
SELECT run_id, repo_id, stop_step
FROM validate_runs AS present JOIN run_rollup AS recorded USING (run_id)
WHERE recorded.status = 'PASSED' AND present.status <> 'PASSED'
