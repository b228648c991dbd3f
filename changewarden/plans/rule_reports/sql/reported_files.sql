-- The files of each valid rule report.
SELECT run_id, generate_subscripts(files, 1)::INT AS file_no, unnest(files) AS file
FROM (SELECT run_id, json_extract(document, '$.fileReport[*]') AS files FROM checked_rule_reports)
