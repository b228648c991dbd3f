-- The readable connection properties of each repository.
SELECT repo_id, rel_path
FROM repo_files
WHERE rel_path = 'src/main/resources/db/liquibase.properties' AND content IS NOT NULL
