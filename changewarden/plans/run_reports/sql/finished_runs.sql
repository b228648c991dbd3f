-- The header of each finished run's report.
SELECT run_id, status, total_ms, total_text, step_count,
    strftime(started_at AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S') AS run_dir,
    strftime(started_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS started,
    coalesce(trace_url, '') AS repo_url,
    coalesce(repos.base_branch, '') AS base_branch,
    printf('%s  %-12s  total %s', if(status = 'PASSED', '✔', '✘'), status, total_text) AS result
FROM runs
JOIN run_rollup USING (run_id)
JOIN run_durations USING (run_id)
LEFT JOIN repos USING (repo_id)
LEFT JOIN redact_urls USING (repo_id)
WHERE ended_at IS NOT NULL
