-- The steps of the latest good delivery of each run report.
WITH latest AS (
    SELECT *, json_extract(document, '$.steps[*]') AS steps
    FROM good_deliveries
    QUALIFY received_at = max(received_at) OVER (PARTITION BY report_id)
)
SELECT report_id, step_no, repo_id, status AS run_status, started_at,
    document ->> 'base_branch' AS base_branch,
    (document ->> 'total_duration_ms')::BIGINT AS total_duration_ms,
    steps[step_no] ->> 'name' AS step_name,
    steps[step_no] ->> 'status' AS step_status,
    (steps[step_no] ->> 'duration_ms')::BIGINT AS duration_ms,
    steps[step_no] ->> 'error' AS error,
    steps[step_no] ->> 'trace' AS trace
FROM (SELECT *, unnest(generate_series(least(1, len(steps)), len(steps)))::INT AS step_no FROM latest)
