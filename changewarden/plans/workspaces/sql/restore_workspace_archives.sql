-- What each path holds once a run's archive is unpacked.
SELECT run_id, clean_path AS rel_path, entry_no, e.kind, size_bytes,
    count(*) OVER same_path AS versions,
    CASE WHEN f.repo_id IS NULL THEN 'created' ELSE 'updated' END AS effect
FROM archive_entries AS e
JOIN unsafe_archive_entries USING (run_id, entry_no)
LEFT JOIN runs USING (run_id)
LEFT JOIN repo_files AS f ON f.repo_id = runs.repo_id AND f.rel_path = clean_path
WHERE clean_path <> ''
WINDOW same_path AS (PARTITION BY run_id, clean_path)
QUALIFY entry_no = max(entry_no) OVER same_path
