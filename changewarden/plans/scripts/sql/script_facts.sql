-- What the name and the text of each released or pending script say.
SELECT *,
    regexp_extract(
        split_part(rel_path, '/', -1),
        '^(([NUnu])(\d{4})_([A-Za-z]+)_(.+?))(_[Rr][Bb])?\....$',
        ['stem', 'series', 'number', 'type', 'description', 'mark']
    ) AS name,
    nullif(translate(name['stem'], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
        AS stem,
    CASE WHEN stem IS NOT NULL THEN coalesce(name['mark'], '') <> '' END AS is_rollback,
    nullif(regexp_extract(content, '(?i)CREATE\s+SCHEMA\s+(?:IF\s+NOT\s+EXISTS\s+)?("?\w+"?)', 1), '')
        .replace('"', '') AS schema_name,
    regexp_extract_all(content, '(?i)GRANT\b[^;]*\bTO\s+(\w+(?:\s*,\s*\w+)*)', 1)
        .list_transform(lambda grantees: regexp_split_to_array(grantees, '\s*,\s*'))
        .flatten()
        .list_filter(lambda r: upper(r) <> 'PUBLIC' AND r NOT IN (
            'pg_read_all_data', 'pg_write_all_data', 'pg_read_all_settings', 'pg_read_all_stats',
            'pg_stat_scan_tables', 'pg_signal_backend', 'pg_monitor', 'pg_database_owner'
        )) AS roles
FROM (SELECT * FROM released_scripts UNION ALL BY NAME SELECT * FROM pending_scripts)
