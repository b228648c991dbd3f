-- The JSON report of each finished run.
WITH steps AS (
    SELECT run_id,
        list(json_merge_patch('{}', json_object(
            'name', step_name, 'status', status, 'duration_ms', duration_ms,
            'error', nullif(error, ''), 'trace', nullif(trace, '')
        )) ORDER BY step_no) AS steps
    FROM scrubbed_steps
    GROUP BY run_id
)
SELECT run_id, run_dir, status, step_count, total_ms AS total_duration_ms,
    json_object(
        'status', status, 'timestamp', started, 'repo_url', repo_url, 'base_branch', base_branch,
        'steps', coalesce(steps, []), 'total_duration_ms', total_ms
    )::VARCHAR AS report
FROM finished_runs LEFT JOIN steps USING (run_id)
