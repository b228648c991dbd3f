-- Lines, warnings and errors per repository and running step.
WITH lines AS (
    SELECT run_id, repo_id,
        last_value(
            CASE WHEN message = 'step.start' THEN nullif(regexp_extract(attr_text, '^step=(\S+)', 1), '') END
            IGNORE NULLS
        ) OVER (PARTITION BY run_id ORDER BY line_no) AS step,
        log_level = 'WARN' OR log_level = 'RAW' AND starts_with(message, '[WARNING]') AS is_warning,
        log_level = 'ERROR' OR log_level = 'RAW' AND starts_with(message, '[ERROR]') AS is_error
    FROM parsed_log_lines
)
SELECT repo_id, coalesce(step, '(none)') AS step_name,
    count(*) AS line_count,
    count(*) FILTER (is_warning) AS warnings,
    count(*) FILTER (is_error) AS errors,
    count(DISTINCT run_id) FILTER (is_error) AS runs_with_errors
FROM lines
GROUP BY ALL
