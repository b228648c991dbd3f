-- Files that hold a secret of any run, found by trying every secret on every file.
WITH uses AS (SELECT run_id, started_at, unnest(secrets) AS secret FROM runs),
candidates AS MATERIALIZED (
    SELECT repo_id, rel_path, content, secret
    FROM repo_files
    JOIN (SELECT DISTINCT secret FROM uses WHERE strlen(secret) >= 8) ON contains(content, secret)
)
SELECT repo_id, rel_path,
    count(DISTINCT secret) AS secret_count,
    count(DISTINCT run_id) AS run_count,
    max(started_at) AS last_used_at
FROM candidates JOIN uses USING (secret)
WHERE regexp_matches(content, '(^|\W)' || regexp_escape(secret) || '(\W|$)')
GROUP BY ALL
