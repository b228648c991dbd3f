-- All roles that a repository's scripts grant to.
SELECT repo_id,
    coalesce(string_agg(DISTINCT role_name, ',' ORDER BY role_name), '') AS role_names,
    count(DISTINCT role_name) AS role_count,
    count(DISTINCT rel_path) AS script_count
FROM repos LEFT JOIN grant_targets USING (repo_id)
GROUP BY repo_id
