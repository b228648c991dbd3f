-- The lines of everything named like a properties file, split at the first equals sign.
WITH files AS (
    SELECT repo_id, rel_path, kind, string_split(content, chr(10)) AS pieces
    FROM repo_files
    WHERE ends_with(lower(rel_path), '.properties') AND content IS NOT NULL
),
lines AS (
    SELECT repo_id, rel_path, kind, len(pieces) AS piece_count,
        generate_subscripts(pieces, 1)::INT AS line_no, unnest(pieces) AS line
    FROM files
)
SELECT repo_id, rel_path, kind, line_no,
    regexp_replace(line, '\r$', '') AS raw_line,
    CASE WHEN contains(line, '=') THEN trim(split_part(line, '=', 1), (FROM white_space)) END AS key,
    trim(line[instr(line, '=') + 1:], (FROM white_space)) AS value,
    contains(line, '=') AND trim(line, (FROM white_space))[1] NOT IN ('#', '!') AS is_entry
FROM lines
WHERE line <> '' OR line_no < piece_count
