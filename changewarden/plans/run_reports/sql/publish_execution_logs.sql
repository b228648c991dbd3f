-- The execution document of each finished run.
WITH documents AS (
    SELECT run_id, run_dir,
        concat_ws(
            chr(10), summary, repeat('─', 65), '  DETALLE DE EJECUCIÓN', repeat('─', 65), '',
            coalesce(string_agg(block || chr(10), '' ORDER BY step_no), '')
        ) AS document
    FROM finished_runs
    JOIN run_summary_text USING (run_id)
    LEFT JOIN step_detail_blocks USING (run_id)
    GROUP BY run_id, run_dir, summary
)
SELECT run_id, run_dir, len(string_split(document, chr(10))) - 1 AS line_count, document
FROM documents
