-- The first tag of the first file that each master changelog includes.
SELECT m.repo_id,
    list_filter(included.tags, lambda t: t <> '')[1] AS tag,
    CASE
        WHEN master_path IS NULL THEN 'no_master'
        WHEN master.includes IS NULL THEN 'bad_master'
        WHEN len(master.includes) = 0 THEN 'no_includes'
        WHEN included.rel_path IS NULL THEN 'include_missing'
        WHEN included.tags IS NULL THEN 'bad_include'
        WHEN tag IS NULL THEN 'no_first_tag'
    END AS error_kind
FROM master_changelog AS m
LEFT JOIN parsed_changelogs AS master ON master.repo_id = m.repo_id AND master.rel_path = master_path
LEFT JOIN included_paths ON attribute = master.includes[1] AND split_part(path, '/', 1) <> '..'
LEFT JOIN parsed_changelogs AS included ON included.repo_id = m.repo_id AND included.rel_path = path
