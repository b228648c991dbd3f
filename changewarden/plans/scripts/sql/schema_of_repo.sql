-- The first schema of each repository in walk order.
SELECT repo_id, schema_name, rel_path AS source_path,
    coalesce('lb_' || schema_name, 'scratch_admin') AS deploy_user
FROM repos LEFT JOIN schema_of_script USING (repo_id)
QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY string_split(rel_path, '/')) = 1
