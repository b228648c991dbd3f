-- Forward and rollback scripts by run and stem.
SELECT run_id, stem,
    count(*) FILTER (NOT is_rollback) AS forward_count,
    count(*) FILTER (is_rollback) AS rollback_count,
    CASE
        WHEN rollback_count = 0 THEN 'no_rollback'
        WHEN forward_count = 0 THEN 'no_forward'
        ELSE 'paired'
    END AS pairing
FROM script_facts
WHERE run_id IS NOT NULL AND stem IS NOT NULL
GROUP BY run_id, stem
