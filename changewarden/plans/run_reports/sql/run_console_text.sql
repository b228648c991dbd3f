-- The quiet and the verbose console view of each finished run.
WITH hidden AS (
    SELECT shown_steps.* REPLACE (
        list_reduce(list_concat([error], credentials), lambda t, x: replace(t, x, '[REDACTED]'))
            AS error,
        list_reduce(list_concat([trace], credentials), lambda t, x: replace(t, x, '[REDACTED]'))
            AS trace
    )
    FROM shown_steps JOIN secrets_and_credentials USING (run_id)
),
steps AS (
    SELECT run_id,
        string_agg(
            printf(E'  %s %s %s (%s)\n', mark, name, if(status = 'PASSED', 'OK', status), duration_text),
            '' ORDER BY position
        ) AS brief,
        string_agg(
            concat(
                printf(E'  [%s] %s %d ms\n', status, name, duration_ms),
                '         Error: ' || nullif(error, '') || chr(10),
                replace(E'         Trace:\n' || nullif(trace, ''), chr(10), chr(10) || repeat(' ', 11))
                    || chr(10)
            ),
            '' ORDER BY position
        ) AS detailed
    FROM (SELECT *, step_name || repeat(' ', 30 - length(step_name)) AS name FROM hidden)
    GROUP BY run_id
)
SELECT run_id,
    concat(
        brief, E'\n  RESULT  ', result, E'\n\n  Detalles completos → ',
        printf(E'%s/%s_%d/execution.log\n', left(run_dir, 10), run_dir, run_id)
    ) AS quiet,
    printf(
        E'\n=== %s ===\nRepo:       %s\nBranch:     %s\nDuration:   %d ms\n\nSteps:\n%s\n',
        status, repo_url, base_branch, total_ms, coalesce(detailed, '')
    ) AS verbose
FROM finished_runs LEFT JOIN steps USING (run_id)
