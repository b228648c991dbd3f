-- The first and last value of each property.
SELECT repo_id, rel_path, key AS prop_key,
    arg_min(value, line_no) AS value_first,
    arg_max(value, line_no) AS value_last,
    count(*) AS entry_count,
    value_first <> value_last AS is_conflict
FROM properties_file_lines
WHERE kind = 'file' AND is_entry
GROUP BY repo_id, rel_path, key
