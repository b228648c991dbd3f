-- The state of each run's rule report.
SELECT run_id,
    CASE
        WHEN document IS NOT NULL THEN 'valid'
        WHEN received_at IS NOT NULL THEN 'invalid'
        ELSE 'absent'
    END AS load_state,
    document ->> '$.globalSummary.status' AS report_status,
    (document ->> '$.globalSummary.score')::DOUBLE AS score,
    try_strptime(
        regexp_extract(
            document ->> '$.globalSummary.analyzerMetadata.executionStartTimestamp',
            '^\d\d/\d\d/\d{4} \d\d:\d\d:\d\d$'
        ),
        '%d/%m/%Y %H:%M:%S'
    ) AT TIME ZONE 'UTC' AS analyzed_at,
    CASE WHEN document IS NOT NULL THEN coalesce(files, 0) END AS file_count,
    CASE WHEN document IS NOT NULL THEN coalesce(violations, 0) END AS violation_count
FROM runs
FULL JOIN checked_rule_reports USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS files FROM reported_files GROUP BY ALL) USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS violations FROM violations_flatten GROUP BY ALL) USING (run_id)
