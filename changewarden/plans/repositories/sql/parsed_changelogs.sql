-- The includes and tags of each readable file. DuckDB has no XML parser, so this only follows the
-- nesting of the tags, and knows no entity but that of the ampersand.
WITH RECURSIVE files AS (
    SELECT repo_id, rel_path,
        regexp_replace(content, '(?s)^\x{FEFF}|<\?.*?\?>|<!--.*?-->', '', 'g') AS markup,
        regexp_full_match(markup, '\s*(<[^<>]+>[^<]*)*<[^<>]+>\s*') AS has_shape
    FROM repo_files
    WHERE content IS NOT NULL
),
reading(repo_id, rel_path, remaining, open, includes, tags) AS (
    SELECT repo_id, rel_path, regexp_extract_all(markup, '<[^<>]+>'),
        []::VARCHAR[], []::VARCHAR[], []::VARCHAR[]
    FROM files
    WHERE has_shape
    UNION ALL
    SELECT repo_id, rel_path, remaining[2:],
        CASE
            WHEN element[2] = '/' THEN open[:-2]
            WHEN element[-2] = '/' THEN open
            ELSE list_append(open, name)
        END,
        CASE
            WHEN element[2] <> '/' AND name = 'include' AND len(open) = 1
                THEN list_append(includes, regexp_extract(element, '\sfile="([^"]*)"', 1))
            ELSE includes
        END,
        CASE
            WHEN element[2] <> '/' AND name = 'tagDatabase' AND open[2:] = ['changeSet']
                THEN list_append(tags, regexp_extract(element, '\stag="([^"]*)"', 1))
            ELSE tags
        END
    FROM (
        SELECT *, remaining[1].replace('''', '"').replace('&amp;', '&') AS element,
            regexp_extract(remaining[1], '^</?(?:\w+:)?(\w+)', 1) AS name
        FROM reading
    )
    WHERE element[2] <> '/' OR open[-1] = name
)
SELECT repo_id, rel_path, includes, tags
FROM files
LEFT JOIN (SELECT * FROM reading WHERE len(remaining) + len(open) = 0) USING (repo_id, rel_path)
