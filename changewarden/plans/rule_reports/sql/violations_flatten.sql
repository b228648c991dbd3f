-- One row per listed violation.
SELECT run_id, file_no, violation_no,
    file ->> 'fileName' AS file_name,
    file ->> 'status' AS file_status,
    violation ->> 'ruleId' AS rule_id,
    violation ->> 'severity' AS severity,
    violation ->> 'message' AS message,
    TRY_CAST(violation ->> 'line' AS INT) AS line_no,
    TRY_CAST(violation ->> 'column' AS INT) AS col_no
FROM (
    SELECT *, generate_subscripts(json_extract(file, '$.violations[*]'), 1)::INT AS violation_no,
        unnest(json_extract(file, '$.violations[*]')) AS violation
    FROM reported_files
)
