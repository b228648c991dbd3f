-- The roles that each released script grants to.
SELECT DISTINCT repo_id, rel_path, unnest(roles) AS role_name
FROM script_facts
WHERE repo_id IS NOT NULL
