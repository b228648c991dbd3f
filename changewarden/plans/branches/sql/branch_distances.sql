-- The commits that a run's head reaches and a long-lived branch does not.
WITH RECURSIVE tips AS (
    SELECT repo_id, commit_id AS tip, ref_name, regexp_replace(ref_name, '^origin/', '') AS branch
    FROM (SELECT repo_id, commit_id, unnest(refs) AS ref_name FROM git_commits)
    WHERE branch IN ('main', 'master', 'develop', 'integration', 'prod', 'qa', 'uat')
    QUALIFY row_number() OVER (PARTITION BY repo_id, branch ORDER BY ref_name = branch, tip DESC) = 1
),
reach(repo_id, start, commit_id) AS (
    SELECT repo_id, commit_id, commit_id
    FROM git_commits
    WHERE commit_id IN (SELECT tip FROM tips UNION SELECT head_commit_id FROM runs)
    UNION
    SELECT reach.repo_id, start, parent.commit_id
    FROM reach
    JOIN (SELECT commit_id, unnest([parent_id, merge_parent_id]) AS target FROM git_commits)
        USING (commit_id)
    JOIN git_commits AS parent ON parent.commit_id = target AND parent.repo_id = reach.repo_id
)
SELECT run_id, branch, ref_name, count(*) - count(from_tip.commit_id) AS distance
FROM runs
JOIN tips USING (repo_id)
JOIN reach AS from_head ON from_head.start = head_commit_id AND from_head.repo_id = runs.repo_id
LEFT JOIN reach AS from_tip ON from_tip.start = tip AND from_tip.commit_id = from_head.commit_id
GROUP BY run_id, branch, ref_name
HAVING count(from_tip.commit_id) > 0
