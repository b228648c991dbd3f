-- Whether each repository is fit to be validated.
SELECT repo_id, team,
    unmet.repo_id IS NULL AS layout_ok,
    accepted AS engine_ok,
    pom_state NOT IN ('no_pom', 'malformed') AS pom_ok,
    tag IS NOT NULL AS tag_ok,
    layout_ok AND engine_ok AND pom_ok AND tag_ok AS is_ready,
    (SELECT count(*) FROM runs WHERE runs.repo_id = repos.repo_id) AS run_count,
    (SELECT max(started_at) FROM runs WHERE runs.repo_id = repos.repo_id) AS last_run_at
FROM repos
JOIN engine_decision USING (repo_id)
JOIN pom_driver_inject USING (repo_id)
JOIN first_rollback_tag USING (repo_id)
LEFT JOIN (SELECT DISTINCT repo_id FROM missing_layout) AS unmet USING (repo_id)
