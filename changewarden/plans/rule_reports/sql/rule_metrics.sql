-- Checks and coverage for each file and, as file 0, each report.
WITH files AS (
    SELECT run_id, file_no,
        coalesce((file ->> '$.summaryMetrics.evaluated')::BIGINT, 0) AS checks,
        coalesce(len(json_extract(file, '$.violations[*]')), 0) AS findings
    FROM reported_files
)
SELECT run_id, scope AS file_no,
    sum(amount)::BIGINT AS file_count,
    sum(checks)::BIGINT AS evaluated,
    sum(findings)::BIGINT AS violated,
    sum(greatest(checks - findings, 0))::BIGINT AS passed,
    CASE WHEN evaluated > 0 THEN (passed * 100000 // evaluated + 5) // 10 / 100 ELSE 0 END AS coverage
FROM (
    SELECT run_id, unnest([file_no, 0]) AS scope, 1 AS amount, checks, findings FROM files
    UNION ALL
    SELECT run_id, 0, 0, 0, 0 FROM checked_rule_reports WHERE document IS NOT NULL
)
GROUP BY run_id, scope
