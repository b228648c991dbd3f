-- Roles that a repository grants to but never creates.
WITH declared AS (
    SELECT DISTINCT repo_id,
        lower(unnest(regexp_extract_all(content, '(?i)\bCREATE\s+(?:ROLE|USER)\s+"?(\w+)', 1)))
            AS role_name
    FROM released_scripts
)
SELECT repo_id, role_name,
    count(DISTINCT rel_path) AS script_count,
    min(rel_path) AS first_path,
    (SELECT count(*) FROM declared AS d WHERE d.role_name = granted.role_name) AS declared_elsewhere
FROM (SELECT repo_id, rel_path, lower(role_name) AS role_name FROM grant_targets) AS granted
ANTI JOIN declared USING (repo_id, role_name)
GROUP BY repo_id, role_name
