-- The commit line and the build failure marker of each trace.
SELECT run_id, step_no, step_name,
    arg_min(line, line_no) FILTER (starts_with(line, 'HEAD is now at ')) AS head_line,
    bool_or(contains(line, 'BUILD FAILURE')) AS build_failure
FROM (
    SELECT run_id, step_no, step_name,
        generate_subscripts(string_split(trace, chr(10)), 1) AS line_no,
        trim(unnest(string_split(trace, chr(10))), (FROM white_space)) AS line
    FROM run_steps
    WHERE trace <> ''
)
GROUP BY ALL
