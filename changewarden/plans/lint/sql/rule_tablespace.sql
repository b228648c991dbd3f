-- New tables whose statement does not end with a tablespace.
SELECT * EXCLUDE (statement)
FROM created_tables
WHERE NOT regexp_matches(statement, '\b(?i:TABLESPACE)\s+[\w"]+\s*$')
