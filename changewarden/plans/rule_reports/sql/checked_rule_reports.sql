-- Each rule report once; its document is null unless the body is valid.
WITH bodies AS (
    SELECT DISTINCT run_id, received_at, CASE WHEN json_valid(body) THEN body::JSON END AS json
    FROM rule_reports
),
expected(path, types) AS (
    VALUES
        ('\$(\.globalSummary(\.analyzerMetadata)?|\.fileReport#(\.violations#)?)?', 'OBJECT'),
        ('\$\.(globalSummary|fileReport#)\.summaryMetrics(\.violationsBySeverity)?', 'OBJECT'),
        ('\$\.fileReport(#\.violations)?', 'ARRAY'),
        ('\$\.(globalSummary|fileReport#)\.status|\$\.fileReport#\.fileName', 'VARCHAR'),
        ('\$\.globalSummary\.analyzerMetadata\.executionStartTimestamp', 'VARCHAR'),
        ('\$\.fileReport#\.violations#\.(ruleId|severity|message)', 'VARCHAR'),
        ('\$\.fileReport#\.violations#\.(line|column)', 'U?BIGINT'),
        ('\$\.(globalSummary|fileReport#)\.summaryMetrics\.evaluated', 'U?BIGINT'),
        ('\$\.(globalSummary|fileReport#)\.summaryMetrics\.violationsBySeverity\..*', 'U?BIGINT'),
        ('\$\.(globalSummary|fileReport#)\.score', 'U?BIGINT|DOUBLE')
),
fields AS (
    SELECT run_id, regexp_replace(node.fullkey, '\[\d+\]', '#', 'g') AS field, node.type
    FROM bodies, json_tree(json) AS node
    WHERE node.type <> 'NULL'
),
mistyped AS (
    SELECT field, type
    FROM (SELECT DISTINCT field, type FROM fields)
    JOIN expected ON regexp_full_match(field, path) AND NOT regexp_full_match(type, types)
)
SELECT run_id, received_at,
    CASE
        WHEN json_type(json) = 'OBJECT'
            AND run_id NOT IN (SELECT run_id FROM fields JOIN mistyped USING (field, type))
            THEN json
    END AS document
FROM bodies
