-- Runs without any script.
SELECT run_id, repo_id,
    (SELECT count(*) FROM input_files AS f WHERE f.run_id = runs.run_id) AS other_entries,
    'USAGE_ERROR' AS status,
    2 AS exit_code
FROM runs ANTI JOIN pending_scripts USING (run_id)
