-- The five rules that each team breaks most.
WITH counts AS (
    SELECT coalesce(repos.team, '(none)') AS team, coalesce(v.rule_id, '') AS rule_id,
        count(*) AS violation_count, count(DISTINCT run_id) AS run_count
    FROM violations_flatten AS v LEFT JOIN runs USING (run_id) LEFT JOIN repos USING (repo_id)
    GROUP BY ALL
)
SELECT team,
    row_number() OVER (PARTITION BY team ORDER BY violation_count DESC, rule_id)::INT AS place,
    rule_id, title, violation_count, run_count
FROM counts LEFT JOIN rule_catalog USING (rule_id)
QUALIFY place <= 5
