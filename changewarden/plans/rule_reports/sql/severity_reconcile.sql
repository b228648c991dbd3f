-- Stated counts that differ from the violations listed.
SELECT run_id, file_no, severity,
    coalesce(s.stated, 0) AS stated, coalesce(violation_count, 0) AS listed
FROM stated_severities AS s FULL JOIN severity_counts USING (run_id, file_no, severity)
WHERE coalesce(s.stated, 0) <> listed
