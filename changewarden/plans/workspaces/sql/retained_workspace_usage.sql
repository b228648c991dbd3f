-- The retained workspaces of each team, and the size of the files that came back in them.
SELECT coalesce(team, '(none)') AS team,
    count(*) AS workspace_count,
    count(*) FILTER (keep_workspace) AS kept_on_request,
    coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
    min(started_at) AS oldest_run_at
FROM teardown_report
JOIN runs USING (run_id)
LEFT JOIN repos USING (repo_id)
LEFT JOIN (
    SELECT run_id, sum(size_bytes) AS size_bytes
    FROM restore_workspace_archives
    WHERE kind = 'file'
    GROUP BY run_id
) USING (run_id)
WHERE workspace = 'retained'
GROUP BY ALL
