-- Whether a repository is reached over SSH.
SELECT repo_id,
    CASE
        WHEN starts_with(url, 'ssh://') THEN true
        WHEN url IS NULL OR contains(url, '://') OR url[1] IN ('/', '.') THEN false
        ELSE instr(url, '@') BETWEEN 1 AND instr(url, ':')
    END AS is_ssh,
    NOT is_ssh AS needs_token
FROM trimmed_remotes
