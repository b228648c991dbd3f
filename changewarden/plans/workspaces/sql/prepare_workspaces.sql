-- The files by which each run's workspace differs from its repository.
WITH ready AS (
    SELECT run_id, content AS pom, deploy_user, deploy_password
    FROM runs
    JOIN engine_decision USING (repo_id)
    JOIN pom_driver_inject USING (repo_id)
    LEFT JOIN (SELECT DISTINCT run_id, deploy_user FROM provisioning_plan) USING (run_id)
    WHERE accepted
        AND pom_state NOT IN ('no_pom', 'malformed')
        AND run_id IN (SELECT run_id FROM pending_scripts GROUP BY ALL HAVING count(content) = count(*))
),
lines AS (
    SELECT run_id, line_no, place,
        CASE
            WHEN deploy_user IS NOT NULL AND key = 'username' THEN 'username=' || deploy_user
            WHEN deploy_user IS NOT NULL AND key = 'password' THEN 'password=' || deploy_password
            ELSE coalesce(key || '=' || override, raw_line)
        END AS line
    FROM ready JOIN patched_lines USING (run_id)
),
files(run_id, rel_path, origin, content) AS (
    SELECT run_id, 'src/main/resources/SQLInput/' || rel_path, 'overlay', content
    FROM ready JOIN pending_scripts USING (run_id)
    UNION ALL
    SELECT run_id, 'pom.xml', 'pom', pom FROM ready
    UNION ALL
    SELECT run_id, 'src/main/resources/db/liquibase.properties', 'properties',
        string_agg(line || chr(10), '' ORDER BY line_no, place)
    FROM lines
    GROUP BY run_id
)
SELECT run_id, rel_path, origin, strlen(content) AS size_bytes, sha256(content) AS sha256 FROM files
