-- The settings that each run ends up with.
WITH layers AS (
    SELECT run_id, setting || ' ' || layer AS source,
        nullif(last(
            CASE WHEN source = 'token env' THEN raw_value ELSE cleaned END ORDER BY setting_no
        ), '') AS value
    FROM given_settings
    WHERE source IS NOT NULL
    GROUP BY run_id, source
),
chosen AS (
    SELECT run_id,
        coalesce(offers['repo_url flag'], nullif(remote.url, ''), offers['repo_url prompt']) AS address,
        coalesce(offers['base_branch flag'], d.base_branch, offers['base_branch prompt']) AS branch,
        coalesce(offers['image flag'], offers['image env'], 'registry.example/postgres:17') AS image,
        CASE
            WHEN offers['token env'] IS NOT NULL THEN 'env'
            WHEN offers['token prompt'] IS NOT NULL THEN 'prompt'
        END AS offered,
        NOT starts_with(address, 'ssh://') AND (
            contains(address, '://')
            OR address[1] IN ('/', '.')
            OR instr(address, '@') NOT BETWEEN 1 AND instr(address, ':')
        ) AS needs_token
    FROM runs
    JOIN detect_base_branch AS d USING (run_id)
    LEFT JOIN trimmed_remotes AS remote USING (repo_id)
    LEFT JOIN (
        SELECT run_id, map_from_entries(list((source, value))) AS offers FROM layers GROUP BY run_id
    ) USING (run_id)
)
SELECT run_id, regexp_replace(address, '://[^@]*@', '://<redacted>@') AS repo_url,
    branch AS base_branch, image,
    CASE WHEN needs_token THEN offered END AS token_source,
    CASE WHEN token_source IS NOT NULL THEN '***' END AS token,
    CASE
        WHEN address IS NULL THEN 'repo_url'
        WHEN branch IS NULL THEN 'base_branch'
        WHEN needs_token AND offered IS NULL THEN 'token'
    END AS missing
FROM chosen
