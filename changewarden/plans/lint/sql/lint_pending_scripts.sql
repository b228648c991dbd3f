-- The violations of each pending script by severity.
WITH violations AS (
    SELECT run_id, rel_path, 'blocker' AS severity FROM rule_audit_columns
    UNION ALL SELECT run_id, rel_path, 'blocker' FROM rule_table_name
    UNION ALL SELECT run_id, rel_path, 'blocker' FROM rule_tablespace
    UNION ALL SELECT run_id, rel_path, 'critical' FROM rule_primary_key
    UNION ALL SELECT run_id, rel_path, 'minor' FROM rule_keyword_case
    UNION ALL SELECT run_id, rel_path, lower(severity) FROM catalog_rule_check
),
scripts AS (
    SELECT run_id, rel_path,
        count(*) FILTER (severity = 'blocker') AS blocker,
        count(*) FILTER (severity = 'critical') AS critical,
        count(*) FILTER (severity = 'major') AS major,
        count(*) FILTER (severity = 'minor') AS minor,
        count(*) FILTER (severity = 'info') AS info,
        CASE WHEN count(content) = 0 THEN 'ERROR' WHEN count(severity) > 0 THEN 'FAIL' ELSE 'PASS' END
            AS file_status
    FROM pending_scripts LEFT JOIN violations USING (run_id, rel_path)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN bool_and(file_status = 'PASS') OVER (PARTITION BY run_id) THEN 'PASS' ELSE 'FAIL' END
        AS run_status
FROM scripts
