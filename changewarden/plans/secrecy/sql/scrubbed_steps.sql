-- Settled steps without their run's secrets, with their position in the run.
SELECT run_id, step_no, step_name, status, duration_ms,
    row_number() OVER (PARTITION BY run_id ORDER BY step_no) AS position,
    list_reduce(list_concat([s.error], secrets), lambda t, x: replace(t, x, '[REDACTED]')) AS error,
    list_reduce(list_concat([s.trace], secrets), lambda t, x: replace(t, x, '[REDACTED]')) AS trace
FROM settled_steps AS s LEFT JOIN usable_secrets USING (run_id)
