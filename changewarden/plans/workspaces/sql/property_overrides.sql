-- The four values that each run sets, with the first line that holds each key, if any.
WITH overrides AS (
    SELECT run_id, repo_id, rel_path, deploy_password, db_password,
        unnest([1, 2, 3, 4]) AS place,
        unnest(['url', 'username', 'password', 'driver']) AS key,
        unnest([
            'jdbc:postgresql://'
                || CASE
                    WHEN alias_host <> '' THEN alias_host || ':' || alias_port
                    ELSE db_host || ':' || db_port
                END
                || '/' || db_name,
            db_user,
            db_password,
            'org.postgresql.Driver'
        ]) AS override
    FROM runs JOIN connection_files USING (repo_id)
)
SELECT overrides.*, min(line_no) AS line_no, coalesce(arg_min(value, line_no), '') AS original
FROM overrides LEFT JOIN properties_file_lines USING (repo_id, rel_path, key)
GROUP BY ALL
