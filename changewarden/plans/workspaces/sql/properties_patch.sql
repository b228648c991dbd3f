-- Each run's connection properties, aimed at its scratch database.
SELECT run_id,
    string_agg(coalesce(key || '=' || override, raw_line) || chr(10), '' ORDER BY line_no, place)
        AS content,
    (count(*) - count(line_no))::INT AS appended
FROM patched_lines
GROUP BY run_id
