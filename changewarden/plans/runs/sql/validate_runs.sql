-- The verdict on each run's pending change.
WITH builds AS (
    SELECT run_id, step_name FROM step_outcome GROUP BY ALL HAVING bool_and(status = 'PASSED')
),
stops AS (
    SELECT run_id, repo_id, tag,
        CASE
            WHEN run_id IN (SELECT run_id FROM no_pending_scripts) THEN 'input-check'
            WHEN repo_id NOT IN (SELECT repo_id FROM repos)
                OR repo_id IN (SELECT repo_id FROM missing_layout WHERE requirement <> 'ruleset')
                THEN 'clone'
            WHEN NOT accepted THEN 'engine-guard'
            WHEN run_id IN (SELECT run_id FROM pending_scripts WHERE content IS NULL) THEN 'overlay'
            WHEN pom_state IN ('no_pom', 'malformed') THEN 'pom-driver-inject'
            WHEN NOT is_open THEN 'pre-sync-validate'
            WHEN (run_id, 'sync') NOT IN (FROM builds) THEN 'sync'
            WHEN tag IS NULL THEN 'first-tag'
            WHEN (run_id, 'rollback') NOT IN (FROM builds) THEN 'rollback'
        END AS stop_step
    FROM runs
    JOIN gate_rule_reports USING (run_id)
    LEFT JOIN engine_decision USING (repo_id)
    LEFT JOIN pom_driver_inject USING (repo_id)
    LEFT JOIN first_rollback_tag USING (repo_id)
)
SELECT run_id, repo_id,
    CASE
        WHEN stop_step IS NULL THEN 'PASSED'
        WHEN stop_step = 'input-check' THEN 'USAGE_ERROR'
        ELSE 'FAILED'
    END AS status,
    CASE status WHEN 'PASSED' THEN 0 WHEN 'FAILED' THEN 1 ELSE 2 END AS exit_code,
    stop_step,
    (SELECT count(*) FROM pending_scripts AS s WHERE s.run_id = stops.run_id) AS script_count,
    CASE WHEN coalesce(stop_step, 'rollback') = 'rollback' THEN tag END AS rollback_tag
FROM stops
