-- The files that a first refresh of the cache stores.
SELECT repo_id, rel_path,
    CASE WHEN cached_sha256 IS NULL THEN 'absent' ELSE 'changed' END AS reason,
    sha256(content) AS sha256,
    strlen(content) AS size_bytes
FROM repo_files
WHERE kind = 'file'
    AND content IS NOT NULL
    AND trim(cached_sha256, (FROM white_space)) IS DISTINCT FROM sha256(content)
