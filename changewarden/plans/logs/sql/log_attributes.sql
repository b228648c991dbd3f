-- The attributes of log records, unquoted.
WITH records AS (
    SELECT run_id, line_no,
        regexp_extract_all(attr_text, '(?:^| )(\w+)=("(?:[^"\\]|\\.)*"|\S*)', 1) AS names,
        regexp_extract_all(attr_text, '(?:^| )(\w+)=("(?:[^"\\]|\\.)*"|\S*)', 2) AS texts
    FROM parsed_log_lines
)
SELECT run_id, line_no, attr_no, attr_key,
    CASE
        WHEN regexp_full_match(text, '"(?:[^"\\]|\\.)*"') THEN coalesce(array_to_string([
            CASE piece
                WHEN '\"' THEN '"'
                WHEN '\\' THEN '\'
                WHEN '\n' THEN chr(10)
                WHEN '\r' THEN chr(13)
                WHEN '\t' THEN chr(9)
                ELSE piece
            END
            FOR piece IN regexp_extract_all(text[2:-2], '\\.|[^\\]+')
        ], ''), '')
        ELSE text
    END AS attr_value
FROM (
    SELECT run_id, line_no, generate_subscripts(names, 1)::INT AS attr_no,
        unnest(names) AS attr_key, unnest(texts) AS text
    FROM records
)
