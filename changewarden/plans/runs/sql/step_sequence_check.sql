-- Steps that break the fixed course of a run.
WITH ranked AS (
    SELECT *,
        list_position([
            'input-check', 'preflight', 'clone', 'engine-guard', 'overlay', 'container-start',
            'readiness-probe', 'schema-setup', 'pom-driver-inject', 'properties-patch',
            'pre-sync-validate', 'sync', 'first-tag', 'rollback', 'cleanup'
        ], step_name) - 1 AS rank,
        step_name <> 'cleanup' AS is_work
    FROM step_outcome
),
placed AS (
    SELECT *,
        last_value(rank IGNORE NULLS) OVER earlier AS previous,
        bool_or(is_work AND status <> 'PASSED') OVER earlier AS follows_failure,
        step_no = max(step_no) OVER (PARTITION BY run_id) AS is_last
    FROM ranked
    WINDOW earlier AS (
        PARTITION BY run_id ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT run_id, step_no,
    unnest(list_distinct([
        CASE WHEN rank IS NULL THEN 'unknown_step' END,
        CASE WHEN rank <= previous THEN 'out_of_order' END,
        CASE WHEN is_work AND rank > coalesce(previous, 0) + 1 THEN 'gap' END,
        CASE WHEN is_work AND follows_failure THEN 'after_failure' END,
        CASE WHEN is_work AND is_last THEN 'no_final_cleanup' END
    ])) AS problem,
    step_name
FROM placed
