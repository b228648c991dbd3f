-- Findings introduced, resolved and kept between consecutive reports.
WITH findings AS (
    SELECT run_id,
        list(DISTINCT [coalesce(file_name, ''), coalesce(rule_id, ''), coalesce(message, '')]) AS found
    FROM violations_flatten
    GROUP BY run_id
),
attempts AS (
    SELECT run_id, lag(run_id) OVER history AS previous_run_id,
        coalesce(found, []) AS present, coalesce(lag(found) OVER history, []) AS earlier
    FROM checked_rule_reports JOIN runs USING (run_id) LEFT JOIN findings USING (run_id)
    WHERE document IS NOT NULL AND developer IS NOT NULL
    WINDOW history AS (PARTITION BY repo_id, developer ORDER BY started_at, run_id)
)
SELECT run_id, previous_run_id, len(present) - kept AS introduced, len(earlier) - kept AS resolved, kept
FROM (SELECT *, len(list_intersect(present, earlier)) AS kept FROM attempts)
WHERE previous_run_id IS NOT NULL
