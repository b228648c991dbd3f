-- What the quiet and the complete sink hold.
SELECT unnest(if(log_level = 'DEBUG', ['file'], ['file', 'console'])) AS sink, run_id, log_level,
    count(*) AS line_count, max(line_no) AS last_line_no
FROM parsed_log_lines
GROUP BY run_id, log_level
