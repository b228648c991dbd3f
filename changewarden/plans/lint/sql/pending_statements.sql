-- The comment-free statements of pending scripts, with the line on which each starts.
SELECT *,
    1 + sum(line_ends) OVER (PARTITION BY run_id, rel_path ORDER BY stmt_no) - line_ends AS first_line
FROM (
    SELECT run_id, rel_path, generate_subscripts(pieces, 1)::INT AS stmt_no,
        unnest(pieces) AS statement, len(string_split(unnest(pieces), chr(10))) - 1 AS line_ends
    FROM (
        SELECT *, string_split(regexp_replace(content, '--[^\n]*', '', 'g'), ';') AS pieces
        FROM pending_scripts
    )
)
