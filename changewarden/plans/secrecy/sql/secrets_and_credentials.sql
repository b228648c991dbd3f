-- Each run's usable secrets, followed by the credentials that they omit, longest first.
WITH given AS (
    SELECT run_id, unnest(settings, recursive := true) FROM runs
),
urls AS (
    SELECT run_id, raw_value AS url FROM given WHERE setting = 'repo_url'
    UNION SELECT run_id, origin_url FROM runs JOIN repos USING (repo_id)
),
used AS (
    SELECT run_id, regexp_extract(url, '://[^/\s:@]*:([^/\s]+)@', 1) AS credential FROM urls
    UNION SELECT run_id, unnest([db_password, deploy_password]) FROM runs
    UNION
    SELECT run_id,
        regexp_replace(raw_value, '^[\x00-\x20\x7f\x85\pZ]+|[\x00-\x20\x7f\x85\pZ]+$', '', 'g')
    FROM given WHERE setting = 'token'
)
SELECT run_id,
    list(credential ORDER BY -length(credential), credential) FILTER (
        credential <> '' AND NOT list_contains(coalesce(listed.secrets, []), credential)
    ) AS credentials,
    list_concat(any_value(listed.secrets), credentials) AS secrets
FROM used LEFT JOIN usable_secrets AS listed USING (run_id)
GROUP BY run_id
