-- The scripts in the input folders of runs.
SELECT run_id, rel_path, content
FROM input_files
WHERE kind = 'file' AND ends_with(lower(rel_path), '.sql')
