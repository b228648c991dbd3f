-- Required files and folders that a repository lacks.
WITH required AS (
    SELECT repo_id,
        unnest(['properties', 'ruleset', 'master_dir']) AS requirement,
        unnest([
            'src/main/resources/db/liquibase.properties',
            'src/main/resources/Validator/RulesContracts/validation-rules.yaml',
            'src/main/resources/db/schema/master-changelog'
        ]) AS required_path
    FROM repos
)
SELECT *
FROM required AS r
WHERE NOT EXISTS (
    SELECT 1
    FROM repo_files AS f
    WHERE f.repo_id = r.repo_id
        AND CASE
            WHEN requirement <> 'master_dir' THEN rel_path = required_path
            ELSE rel_path = required_path AND kind = 'dir'
                OR starts_with(rel_path, required_path || '/')
        END
)
