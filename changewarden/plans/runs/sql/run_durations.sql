-- The wall-clock time of each run beside the time of its steps.
SELECT run_id, total_ms,
    coalesce(sum(duration_ms), 0)::BIGINT AS steps_ms,
    total_ms - steps_ms AS gap_ms,
    first(step_name ORDER BY duration_ms DESC, step_no) AS slowest_step,
    duration_text AS total_text
FROM run_totals LEFT JOIN settled_steps USING (run_id) LEFT JOIN duration_texts ON ms = total_ms
GROUP BY run_id, total_ms, duration_text
