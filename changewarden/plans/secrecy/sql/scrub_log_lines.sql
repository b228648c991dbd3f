-- Each log line without its run's secrets and credentials, written plainly or with escapes.
WITH spellings AS (
    SELECT run_id, flatten(list_transform(secrets, lambda secret: [
        secret.replace('\', '\\').replace('"', '\"')
            .replace(chr(10), '\n').replace(chr(13), '\r').replace(chr(9), '\t'),
        secret
    ])) AS texts
    FROM secrets_and_credentials
),
sought AS (
    SELECT run_id, list_filter(texts, lambda text, i: list_position(texts, text) = i) AS texts
    FROM spellings
),
scrubbed AS (
    SELECT run_id, line_no, line AS raw,
        list_reduce(list_concat([line], texts), lambda t, x: replace(t, x, '[REDACTED]')) AS clean
    FROM log_lines LEFT JOIN sought USING (run_id)
)
SELECT DISTINCT run_id, line_no, clean AS line, clean IS DISTINCT FROM raw AS changed FROM scrubbed
