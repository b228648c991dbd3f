-- The scripts in the repositories.
SELECT repo_id, rel_path, content
FROM repo_files
WHERE kind = 'file' AND ends_with(lower(rel_path), '.sql')
