-- The schema that each released script creates.
SELECT repo_id, rel_path, schema_name
FROM script_facts
WHERE repo_id IS NOT NULL AND schema_name IS NOT NULL
