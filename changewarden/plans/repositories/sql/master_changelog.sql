-- The first XML file by name in each repository's master folder.
SELECT r.repo_id, min(rel_path) AS master_path, count(rel_path) AS candidate_count
FROM repos AS r
LEFT JOIN repo_files AS f
    ON f.repo_id = r.repo_id
    AND kind <> 'dir'
    AND regexp_full_match(rel_path, 'src/main/resources/db/schema/master-changelog/[^/]*(?i:\.xml)')
GROUP BY r.repo_id
