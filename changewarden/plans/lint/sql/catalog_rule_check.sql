-- Pending statements that break a pattern rule of the catalog.
SELECT run_id, rel_path, stmt_no, rule_id, severity
FROM pending_statements
JOIN (SELECT * FROM rule_catalog WHERE is_enabled AND find_regex IS NOT NULL)
    ON regexp_matches(statement, '(?is)' || find_regex)
WHERE NOT coalesce(regexp_matches(statement, '(?is)' || unless_regex), false)
