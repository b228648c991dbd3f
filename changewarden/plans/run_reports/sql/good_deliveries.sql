-- The deliveries of run reports that are valid and have a known status and a real time.
WITH bodies AS (
    SELECT DISTINCT report_id, repo_id, received_at,
        CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM run_reports
),
expected(field, types) AS (
    VALUES
        ('\$(\.steps\[\d+\])?', 'OBJECT'),
        ('\$\.steps', 'ARRAY'),
        ('\$\.(status|timestamp|repo_url|base_branch)', 'VARCHAR'),
        ('\$\.steps\[\d+\]\.(name|status|error|trace)', 'VARCHAR'),
        ('\$\.(total_duration_ms|steps\[\d+\]\.duration_ms)', 'U?BIGINT')
),
fields AS (
    SELECT report_id, received_at, node.fullkey, node.type
    FROM bodies, json_tree(document) AS node
    WHERE node.type <> 'NULL'
),
mistyped AS (
    SELECT fullkey, type
    FROM (SELECT DISTINCT fullkey, type FROM fields)
    JOIN expected ON regexp_full_match(fullkey, field) AND NOT regexp_full_match(type, types)
)
SELECT report_id, repo_id, received_at, document,
    document ->> 'status' AS status,
    try_strptime(
        regexp_extract(document ->> 'timestamp', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
        '%Y-%m-%dT%H:%M:%SZ'
    ) AT TIME ZONE 'UTC' AS started_at
FROM bodies
ANTI JOIN (SELECT * FROM fields JOIN mistyped USING (fullkey, type)) USING (report_id, received_at)
WHERE status IN ('PASSED', 'FAILED', 'ABORTED', 'USAGE_ERROR') AND started_at IS NOT NULL
