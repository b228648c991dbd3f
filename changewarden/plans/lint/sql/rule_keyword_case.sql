-- Reserved words outside comments and quotes that are not in upper case.
WITH tokens AS (
    SELECT run_id, rel_path, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS word
    FROM (
        SELECT *, regexp_extract_all(content, '--[^\n]*|''[^'']*''|"[^"]*"|\w+|\s+|\W') AS pieces
        FROM pending_scripts
    )
),
offenders AS (
    SELECT run_id, rel_path, word,
        sum(length(word)) OVER (PARTITION BY run_id, rel_path ORDER BY place)::BIGINT - length(word)
            AS lead_in
    FROM tokens
    QUALIFY word <> upper(word) AND upper(word) IN (
        'ADD', 'ALTER', 'BEGIN', 'BIGINT', 'CONSTRAINT', 'CREATE', 'DELETE', 'DROP', 'END', 'FROM',
        'GRANT', 'INDEX', 'INSERT', 'INTEGER', 'INTO', 'KEY', 'NAME', 'NOT', 'NULL', 'ON',
        'PRIMARY', 'SELECT', 'SET', 'TABLE', 'TEXT', 'TO', 'UPDATE', 'VALUES', 'VARCHAR', 'WHERE'
    )
)
SELECT run_id, rel_path,
    len(string_split(content[:lead_in], chr(10)))::INT AS line_no,
    length(string_split(content[:lead_in], chr(10))[-1])::INT + 1 AS col_no,
    word
FROM offenders JOIN pending_scripts USING (run_id, rel_path)
