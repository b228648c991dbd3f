-- The lines of each run's properties; key and override are set for those that are rewritten.
SELECT run_id, line_no, place, raw_line, key, override
FROM (
    SELECT run_id, line_no, raw_line
    FROM runs JOIN connection_files USING (repo_id) JOIN properties_file_lines USING (repo_id, rel_path)
)
FULL JOIN property_overrides USING (run_id, line_no)
