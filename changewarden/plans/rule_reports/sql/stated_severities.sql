-- The counts by severity that each file and, as file 0, each report states.
SELECT run_id, file_no, entry.key AS severity, coalesce(entry.value::BIGINT, 0) AS stated
FROM (
    SELECT run_id, file_no, file AS scope FROM reported_files
    UNION ALL
    SELECT run_id, 0, document -> 'globalSummary' FROM checked_rule_reports
), json_each(json_extract(scope, '$.summaryMetrics.violationsBySeverity')) AS entry
WHERE entry.key IS NOT NULL
