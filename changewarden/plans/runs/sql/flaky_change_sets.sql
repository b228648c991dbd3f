-- Equal sets of scripts that both passed and failed.
WITH changes AS (
    SELECT run_id, list([rel_path, content] ORDER BY rel_path) AS scripts
    FROM pending_scripts
    GROUP BY run_id
    HAVING count(content) = count(*)
)
SELECT min(run_id) AS first_run_id, runs.repo_id, len(scripts) AS script_count,
    count(*) FILTER (status = 'PASSED') AS passed_runs,
    count(*) FILTER (status = 'FAILED') AS failed_runs,
    string_agg(DISTINCT step_name, ',' ORDER BY step_name) AS failing_steps
FROM runs
JOIN run_rollup USING (run_id)
JOIN changes USING (run_id)
LEFT JOIN first_failing_step USING (run_id)
WHERE status IN ('PASSED', 'FAILED')
GROUP BY runs.repo_id, scripts
HAVING passed_runs > 0 AND failed_runs > 0
