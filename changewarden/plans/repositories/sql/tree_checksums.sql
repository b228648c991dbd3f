-- One SHA-256 per repository over paths and contents in walk order.
SELECT repo_id,
    sha256(string_agg(rel_path || content, '' ORDER BY string_split(rel_path, '/'))) AS tree_sha256,
    count(*) AS file_count,
    sum(strlen(content))::BIGINT AS total_bytes
FROM repo_files
WHERE kind = 'file' AND content IS NOT NULL
GROUP BY repo_id
