-- Listed violations by severity for each file and, as file 0, each report.
SELECT run_id, file_no, severity, sum(amount)::BIGINT AS violation_count
FROM (
    SELECT run_id, unnest([v.file_no, 0]) AS file_no, lower(coalesce(v.severity, '')) AS severity,
        1 AS amount
    FROM violations_flatten AS v
    UNION ALL
    SELECT run_id, 0, unnest(['blocker', 'critical', 'major', 'minor', 'info']), 0
    FROM checked_rule_reports
    WHERE document IS NOT NULL
)
GROUP BY ALL
