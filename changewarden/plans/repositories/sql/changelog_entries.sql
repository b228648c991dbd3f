-- The includes and tags of each changelog, or one row saying that it is invalid.
WITH files AS (
    SELECT repo_id, rel_path, includes, tags
    FROM repo_files LEFT JOIN parsed_changelogs USING (repo_id, rel_path)
    WHERE kind = 'file'
        AND starts_with(rel_path, 'src/main/resources/db/')
        AND ends_with(lower(rel_path), '.xml')
)
SELECT repo_id, rel_path, 'include' AS entry_kind,
    generate_subscripts(includes, 1)::INT AS entry_no, unnest(includes) AS entry_value
FROM files
UNION ALL
SELECT repo_id, rel_path, 'tag', generate_subscripts(tags, 1)::INT, unnest(tags) FROM files
UNION ALL
SELECT repo_id, rel_path, 'invalid', 0, NULL FROM files WHERE includes IS NULL
