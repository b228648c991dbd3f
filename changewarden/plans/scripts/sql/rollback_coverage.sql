-- Objects that a forward script creates and no partner drops.
WITH scripts AS (
    SELECT run_id, rel_path, stem, is_rollback,
        regexp_replace(content, '--[^\n]*', '', 'g') AS code,
        printf(
            CASE
                WHEN is_rollback THEN '(?i)\bDROP\s+(%s)\s+(?:IF\s+EXISTS\s+)?([\w."]+)'
                ELSE '(?i)\bCREATE\s+(?:OR\s+REPLACE\s+|UNIQUE\s+)?(%s)\s+'
                    || '(?:IF\s+NOT\s+EXISTS\s+)?([\w."]+)'
            END,
            'TABLE|INDEX|SEQUENCE|TYPE|FUNCTION|PROCEDURE'
        ) AS pattern
    FROM script_facts
    WHERE run_id IS NOT NULL AND stem IS NOT NULL
),
objects AS (
    SELECT DISTINCT run_id, rel_path, stem, is_rollback,
        upper(unnest(regexp_extract_all(code, pattern, 1))) AS object_kind,
        lower(replace(split_part(unnest(regexp_extract_all(code, pattern, 2)), '.', -1), '"', ''))
            AS object_name
    FROM scripts
)
SELECT run_id, rel_path, object_kind, object_name,
    (run_id, stem) IN (SELECT (run_id, stem) FROM scripts WHERE is_rollback) AS has_partner
FROM (SELECT * FROM objects WHERE NOT is_rollback)
ANTI JOIN (SELECT * FROM objects WHERE is_rollback) USING (run_id, stem, object_kind, object_name)
