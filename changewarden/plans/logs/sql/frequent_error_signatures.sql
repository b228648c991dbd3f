-- The kinds of build error that make up at least one percent of all.
SELECT line[9:].regexp_replace('"[^"]*"', '"?"', 'g').regexp_replace('\d+', '#', 'g') AS signature,
    count(*) AS occurrences,
    sum(count(*)) OVER ()::BIGINT AS total_errors
FROM (SELECT DISTINCT run_id, line_no, line FROM log_lines WHERE starts_with(line, '[ERROR] '))
GROUP BY signature
QUALIFY occurrences * 100 >= total_errors
