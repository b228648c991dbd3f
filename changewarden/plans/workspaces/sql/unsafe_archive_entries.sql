-- Whether each archive entry is safe to unpack, and where it lands.
WITH RECURSIVE resolving(run_id, entry_no, remaining, destination) AS (
    SELECT run_id, entry_no, string_split(entry_name, '/'), ['srv', 'out'] FROM archive_entries
    UNION ALL
    SELECT run_id, entry_no, remaining[2:],
        CASE
            WHEN remaining[1] IN ('', '.') THEN destination
            WHEN remaining[1] = '..' THEN destination[:-2]
            ELSE list_append(destination, remaining[1])
        END
    FROM resolving
    WHERE len(remaining) > 0
)
SELECT run_id, entry_no,
    CASE
        WHEN list_contains(string_split(entry_name, '/'), '.git') THEN 'git_metadata'
        WHEN destination[:2] <> ['srv', 'out'] THEN 'escapes'
        WHEN kind NOT IN ('file', 'dir', 'symlink') THEN 'special_kind'
        ELSE 'kept'
    END AS decision,
    CASE WHEN decision = 'kept' THEN coalesce(array_to_string(destination[3:], '/'), '') END
        AS clean_path
FROM archive_entries JOIN resolving USING (run_id, entry_no)
WHERE len(remaining) = 0
