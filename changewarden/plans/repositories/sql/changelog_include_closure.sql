-- Every path that a master changelog leads to.
WITH RECURSIVE links AS (
    SELECT repo_id, rel_path, path
    FROM (SELECT repo_id, rel_path, unnest(includes) AS attribute FROM parsed_changelogs)
    JOIN included_paths USING (attribute)
    WHERE path IS NOT NULL
),
reached(repo_id, rel_path, depth) AS (
    SELECT repo_id, master_path, 0 FROM master_changelog WHERE master_path IS NOT NULL
    UNION
    SELECT repo_id, path, depth + 1
    FROM reached
    JOIN links USING (repo_id, rel_path)
    JOIN (SELECT repo_id, count(*) AS link_count FROM links GROUP BY repo_id) USING (repo_id)
    WHERE depth < link_count
)
SELECT repo_id, rel_path, min(depth) AS depth,
    CASE
        WHEN file.rel_path IS NULL THEN 'missing' WHEN includes IS NULL THEN 'invalid' ELSE 'ok'
    END AS file_state
FROM reached LEFT JOIN parsed_changelogs AS file USING (repo_id, rel_path)
GROUP BY ALL
