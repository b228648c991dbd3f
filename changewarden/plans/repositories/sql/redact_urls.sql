-- The two display forms of each repository's URL.
SELECT repo_id,
    regexp_replace(url, '://[^@]*@', '://<redacted>@') AS trace_url,
    CASE
        WHEN url IS NULL OR is_ssh OR regexp_matches(url, '^https?://') THEN url
        ELSE '(redacted-url)'
    END AS command_url,
    coalesce(command_url = url AND trace_url <> url, false) AS shows_userinfo
FROM trimmed_remotes JOIN url_transport USING (repo_id)
