-- Why a valid report closes the gate.
SELECT run_id,
    concat(
        printf(
            'SQL rules validation failed: status=%s score=%.1f',
            coalesce(document ->> '$.globalSummary.status', ''),
            coalesce((document ->> '$.globalSummary.score')::DOUBLE, 0)
        ),
        (
            SELECT ' violations=[' || string_agg(severity || ':' || stated, ', ' ORDER BY severity)
                || ']'
            FROM stated_severities AS s
            WHERE s.run_id = r.run_id AND file_no = 0
        ),
        (
            SELECT ' files=[' || string_agg(file_name, ', ' ORDER BY file_no) || ']'
            FROM offending_files AS o
            WHERE o.run_id = r.run_id
        )
    ) AS message
FROM checked_rule_reports AS r
WHERE document IS NOT NULL
    AND coalesce(document ->> '$.globalSummary.status', '') NOT IN ('PASS', 'INFO')
