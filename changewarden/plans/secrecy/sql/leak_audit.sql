-- The places where a run's own secrets show.
WITH texts AS (
    SELECT run_id, 'error' AS found_in, step_no AS item_no, error AS text FROM run_steps
    UNION SELECT run_id, 'trace', step_no, trace FROM run_steps
    UNION SELECT run_id, 'log', line_no, line FROM log_lines
),
numbered AS (
    SELECT run_id, secret, min(place)::INT AS secret_no
    FROM (SELECT run_id, unnest(secrets) AS secret, generate_subscripts(secrets, 1) AS place FROM runs)
    WHERE secret <> ''
    GROUP BY ALL
)
SELECT run_id, found_in, item_no, secret_no, len(string_split(text, secret)) - 1 AS hits
FROM texts JOIN numbered USING (run_id)
WHERE contains(text, secret)
