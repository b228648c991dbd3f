-- The digest of each finished run.
WITH steps AS (
    SELECT run_id,
        string_agg(
            concat(
                printf('   %s %2d  ', mark, position),
                step_name, repeat(' ', 25 - length(step_name)), '  ', duration_text, chr(10),
                '          └─ ERROR: ' || failure || chr(10)
            ),
            '' ORDER BY position
        ) AS lines
    FROM shown_steps
    GROUP BY run_id
)
SELECT run_id,
    concat(
        '  RUN  ', run_dir, '   ·   branch: ' || nullif(base_branch, ''), E'\n\n',
        lines, E'\n   RESULT   ', result, chr(10)
    ) AS summary
FROM finished_runs LEFT JOIN steps USING (run_id)
