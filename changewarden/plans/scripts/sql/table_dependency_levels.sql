-- The level of each table among the foreign keys of its repository.
WITH RECURSIVE pieces AS (
    SELECT repo_id, unnest(string_split(regexp_replace(content, '--[^\n]*', '', 'g'), ';')) AS piece
    FROM released_scripts
),
subjects AS (
    SELECT repo_id, piece, upper(found.verb) AS verb, lower(replace(found.name, '"', '')) AS child
    FROM (
        SELECT *, regexp_extract(
            piece,
            '(?i)\b(CREATE|ALTER)\s+TABLE\s+(?:IF\s+(?:NOT\s+)?EXISTS\s+)?(?:ONLY\s+)?([\w."]+)',
            ['verb', 'name']
        ) AS found
        FROM pieces
    )
),
created AS (SELECT DISTINCT repo_id, child FROM subjects WHERE verb = 'CREATE'),
links AS (
    SELECT DISTINCT *
    FROM (
        SELECT repo_id, child,
            lower(replace(unnest(regexp_extract_all(piece, '(?i)\bREFERENCES\s+([\w."]+)', 1)), '"', ''))
                AS parent
        FROM subjects SEMI JOIN created USING (repo_id, child)
    )
    WHERE child <> parent AND (repo_id, parent) IN (SELECT (repo_id, child) FROM created)
),
ancestry(repo_id, child, ancestor) AS (
    SELECT * FROM links
    UNION
    SELECT a.repo_id, a.child, l.parent
    FROM ancestry AS a JOIN links AS l ON l.repo_id = a.repo_id AND l.child = a.ancestor
),
tangled AS (
    SELECT repo_id, child
    FROM ancestry
    SEMI JOIN (SELECT * FROM ancestry WHERE child = ancestor) USING (repo_id, ancestor)
),
chains(repo_id, child, length) AS (
    SELECT repo_id, child, 0 FROM created ANTI JOIN tangled USING (repo_id, child)
    UNION
    SELECT l.repo_id, l.child, length + 1
    FROM chains AS c
    JOIN (SELECT * FROM links ANTI JOIN tangled USING (repo_id, child)) AS l
        ON l.repo_id = c.repo_id AND l.parent = c.child
)
SELECT repo_id, child AS table_name, count(DISTINCT parent) AS parent_count, max(length) AS dep_level
FROM created LEFT JOIN links USING (repo_id, child) LEFT JOIN chains USING (repo_id, child)
GROUP BY repo_id, child
