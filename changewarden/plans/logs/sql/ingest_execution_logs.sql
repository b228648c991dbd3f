-- Log events; raw lines have the time of the last record before them.
SELECT run_id, line_no,
    last_value(own_time IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY line_no) AS logged_at,
    log_level, message, attr_text
FROM parsed_log_lines
