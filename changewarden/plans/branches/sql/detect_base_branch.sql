-- The upstream of each run, else its nearest long-lived branch.
WITH tracking AS (
    SELECT run_id,
        nullif(regexp_replace(trim(upstream, (FROM white_space)), '^[^/]*/', ''), '') AS tracked
    FROM runs
),
nearest AS (
    SELECT DISTINCT ON (run_id) *
    FROM branch_distances
    ORDER BY distance,
        list_position(['main', 'master', 'develop', 'integration', 'prod', 'qa', 'uat'], branch)
)
SELECT tracking.run_id, coalesce(tracked, branch) AS base_branch,
    CASE
        WHEN tracked IS NOT NULL THEN 'upstream'
        WHEN branch IS NOT NULL THEN 'merge_base'
        ELSE 'none'
    END AS detected_by,
    distance
FROM tracking LEFT JOIN nearest ON nearest.run_id = tracking.run_id AND tracked IS NULL
