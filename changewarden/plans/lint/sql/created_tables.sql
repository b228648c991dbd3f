-- The pending statements that create a table.
SELECT run_id, rel_path, stmt_no,
    (first_line + len(string_split(found.lead_in, chr(10))) - 1)::INT AS line_no,
    replace(split_part(found.name, '.', -1), '"', '') AS table_name,
    statement
FROM (
    SELECT *, regexp_extract(
        statement,
        '(?is)^(.*?)\bCREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?([\w."]+)',
        ['lead_in', 'name']
    ) AS found
    FROM pending_statements
)
WHERE found.name <> ''
