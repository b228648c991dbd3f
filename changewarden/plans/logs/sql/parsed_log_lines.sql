-- Each log line once, with the parts of those that are records.
WITH heads AS (
    SELECT DISTINCT run_id, repo_id, line_no, line,
        regexp_extract(
            line,
            '(?s)^\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\] {2}(DEBUG|INFO |WARN |ERROR) {2}▸ (.*)',
            ['time', 'level', 'rest']
        ) AS head
    FROM log_lines
)
SELECT run_id, repo_id, line_no,
    try_strptime(head.time, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS own_time,
    CASE WHEN own_time IS NULL THEN 'RAW' ELSE trim(head.level) END AS log_level,
    CASE WHEN own_time IS NULL THEN line ELSE split_part(head.rest, '    ', 1) END AS message,
    CASE
        WHEN own_time IS NOT NULL AND message <> head.rest THEN head.rest[length(message) + 5:]
    END AS attr_text
FROM heads
