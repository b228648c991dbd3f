-- The decision on each rule report by itself.
SELECT run_id, received_at,
    CASE WHEN document IS NULL THEN 'no_report' WHEN message IS NULL THEN 'accepted' ELSE 'rejected' END
        AS outcome,
    outcome = 'accepted' AS is_open,
    CASE WHEN document IS NOT NULL THEN coalesce(document ->> '$.globalSummary.status', '') END
        AS report_status,
    message
FROM checked_rule_reports LEFT JOIN gate_message USING (run_id)
