-- New tables whose name breaks the standard.
SELECT * EXCLUDE (statement),
    NOT regexp_matches(table_name, '(?i)^T[ATCH]') AS bad_prefix,
    length(table_name) > 15 AS too_long
FROM created_tables
WHERE bad_prefix OR too_long
