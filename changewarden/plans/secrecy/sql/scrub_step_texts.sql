-- The recorded texts of each step without its run's secrets.
SELECT run_id, step_no, new_error AS error, new_trace AS trace,
    (new_error, new_trace) IS DISTINCT FROM (s.error, s.trace) AS changed
FROM (
    SELECT DISTINCT run_id, step_no, error, trace,
        list_reduce(list_concat([error], secrets), lambda t, x: replace(t, x, '[REDACTED]'))
            AS new_error,
        list_reduce(list_concat([trace], secrets), lambda t, x: replace(t, x, '[REDACTED]'))
            AS new_trace
    FROM run_steps LEFT JOIN usable_secrets USING (run_id)
) AS s
