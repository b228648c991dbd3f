-- The gate's decision on each run.
WITH rulesets AS (
    SELECT repo_id, rel_path
    FROM repo_files
    WHERE rel_path = 'src/main/resources/Validator/RulesContracts/validation-rules.yaml'
)
SELECT runs.run_id,
    CASE
        WHEN rel_path IS NULL THEN 'no_ruleset'
        WHEN document IS NULL THEN 'no_report'
        WHEN message IS NULL THEN 'accepted'
        ELSE 'rejected'
    END AS outcome,
    outcome = 'accepted' AS is_open,
    CASE WHEN document IS NOT NULL THEN coalesce(document ->> '$.globalSummary.status', '') END
        AS report_status,
    CASE WHEN document IS NOT NULL THEN coalesce((document ->> '$.globalSummary.score')::DOUBLE, 0) END
        AS score,
    message
FROM runs
LEFT JOIN rulesets USING (repo_id)
LEFT JOIN checked_rule_reports AS r ON r.run_id = runs.run_id AND rel_path IS NOT NULL
LEFT JOIN gate_message AS m ON m.run_id = r.run_id
