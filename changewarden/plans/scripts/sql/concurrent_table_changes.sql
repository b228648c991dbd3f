-- Each run and table, with the runs by others that changed that table in the week before.
WITH changes AS (
    SELECT DISTINCT run_id, repo_id, developer, started_at,
        lower(replace(unnest(
            regexp_extract_all(code, '(?i)\b(?:(?:CREATE|ALTER|DROP)\s+TABLE|INSERT\s+INTO'
                || '|DELETE\s+FROM)\s+(?:IF\s+(?:NOT\s+)?EXISTS\s+)?(?:ONLY\s+)?([\w."]+)', 1)
            || regexp_extract_all(code, '(?i)\bUPDATE\s+(?:ONLY\s+)?([\w."]+)\s+SET\b', 1)
        ), '"', '')) AS table_name
    FROM (SELECT *, regexp_replace(content, '--[^\n]*', '', 'g') AS code FROM pending_scripts)
    JOIN runs USING (run_id)
    WHERE NOT regexp_matches(rel_path, '(?i)_RB\.sql$')
)
SELECT own.run_id, table_name, repo_id, count(*) AS rival_runs,
    count(DISTINCT rival.developer) AS rival_developers,
    last(rival.run_id ORDER BY rival.started_at, rival.run_id) AS latest_rival_id
FROM changes AS own JOIN changes AS rival USING (repo_id, table_name)
WHERE own.developer <> rival.developer
    AND epoch_us(own.started_at) - epoch_us(rival.started_at) BETWEEN 0 AND 168 * 3600000000
GROUP BY ALL
