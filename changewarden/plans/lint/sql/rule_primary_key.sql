-- New tables to which no other statement of the script adds a primary key.
WITH keyed AS (
    SELECT run_id, rel_path, stmt_no,
        regexp_extract(statement, '(?i)\bALTER\s+TABLE\s+(?:IF\s+EXISTS\s+)?(?:ONLY\s+)?([\w."]+)', 1)
            AS name
    FROM pending_statements
    WHERE regexp_matches(statement, '(?i)\bPRIMARY\s+KEY\b') AND name <> ''
)
SELECT * EXCLUDE (statement)
FROM created_tables AS t
ANTI JOIN keyed AS k
    ON k.run_id = t.run_id
    AND k.rel_path = t.rel_path
    AND k.stmt_no <> t.stmt_no
    AND lower(replace(split_part(name, '.', -1), '"', '')) = lower(table_name)
