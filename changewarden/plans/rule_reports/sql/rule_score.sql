-- The severity-weighted score of each file and, as file 0, each report.
WITH counted AS (
    SELECT run_id, file_no, evaluated,
        coalesce(sum(violation_count) FILTER (severity = 'blocker'), 0) AS blocker,
        coalesce(sum(violation_count) FILTER (severity = 'critical'), 0) AS critical,
        coalesce(sum(violation_count) FILTER (severity = 'major'), 0) AS major,
        coalesce(sum(violation_count) FILTER (severity = 'minor'), 0) AS minor,
        coalesce(sum(violation_count) FILTER (severity = 'info'), 0) AS info
    FROM rule_metrics LEFT JOIN severity_counts USING (run_id, file_no)
    GROUP BY run_id, file_no, evaluated
)
SELECT run_id, file_no,
    (32 * blocker + 16 * critical + 8 * major + 4 * minor + 2 * info)::BIGINT AS total_weight,
    CASE
        WHEN evaluated > 0 THEN 100 * greatest(0, 1 - total_weight / (32 * evaluated))
            * pow(0.5, blocker) * pow(0.85, critical) * pow(0.95, major)
        WHEN file_no = 0 THEN 100
        ELSE 0
    END AS score
FROM counted
