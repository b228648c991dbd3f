-- The latest verdict of each repository and branch.
SELECT repo_id, base_branch, report_id, status, started_at,
    max(CASE WHEN status = 'PASSED' THEN started_at END) OVER (PARTITION BY repo_id, base_branch)
        AS last_passed_at
FROM (SELECT *, coalesce(document ->> 'base_branch', '') AS base_branch FROM good_deliveries)
QUALIFY row_number() OVER (
    PARTITION BY repo_id, base_branch ORDER BY started_at DESC, report_id DESC, received_at DESC
) = 1
