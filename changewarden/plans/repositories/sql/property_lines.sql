-- The lines of properties files, with the key of each entry.
SELECT repo_id, rel_path, line_no, raw_line, is_entry, CASE WHEN is_entry THEN key END AS prop_key
FROM properties_file_lines
WHERE kind = 'file'
