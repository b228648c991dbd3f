-- What laying the pending scripts over the input folder does to each path.
WITH source AS (SELECT * FROM pending_scripts SEMI JOIN runs USING (run_id)),
target AS (
    SELECT run_id, f.rel_path[length('src/main/resources/SQLInput/') + 1:] AS rel_path, kind, content
    FROM runs SEMI JOIN source USING (run_id) JOIN repo_files AS f USING (repo_id)
    WHERE starts_with(f.rel_path, 'src/main/resources/SQLInput/')
)
SELECT run_id, rel_path,
    CASE
        WHEN target.run_id IS NULL THEN 'added'
        WHEN source.run_id IS NULL THEN 'removed'
        WHEN kind = 'file' AND source.content = target.content THEN 'unchanged'
        ELSE 'replaced'
    END AS effect
FROM source FULL JOIN target USING (run_id, rel_path)
