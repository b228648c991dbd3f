-- The exclusive or of the digests of each repository's files.
SELECT repo_id,
    lower(hex(bit_xor(unhex(sha256(sha256(content) || rel_path))::BIT)::BLOB)) AS fingerprint,
    count(*) AS file_count,
    sum(strlen(content))::BIGINT AS total_bytes
FROM repo_files
WHERE kind = 'file' AND content IS NOT NULL
GROUP BY repo_id
