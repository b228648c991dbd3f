-- Each step once, with the status and error of build containers filled in.
SELECT DISTINCT run_id, step_no, step_name, duration_ms, trace,
    CASE
        WHEN s.status IS NOT NULL THEN s.status
        WHEN cancelled THEN 'ABORTED'
        WHEN exit_code = 0 AND NOT contains(coalesce(trace, ''), 'BUILD FAILURE') THEN 'PASSED'
        ELSE 'FAILED'
    END AS status,
    CASE
        WHEN s.status IS NOT NULL THEN s.error
        WHEN cancelled THEN 'context cancelled'
        WHEN exit_code IS DISTINCT FROM 0
            THEN 'maven container exited with code ' || coalesce(exit_code, 1)
        WHEN contains(trace, 'BUILD FAILURE') THEN 'BUILD FAILURE detected in Maven output'
    END AS error
FROM run_steps AS s
