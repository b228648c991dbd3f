-- What the cleanup of each run did.
SELECT run_id,
    CASE WHEN len(messages) > 0 THEN 'FAILED' ELSE 'PASSED' END AS cleanup_status,
    CASE WHEN len(messages) > 0 THEN array_to_string(list_reverse(messages), '; ') END AS errors,
    CASE WHEN list_contains(resources, 'container') THEN 'removed' ELSE 'n/a' END AS container,
    CASE WHEN list_contains(resources, 'network') THEN 'removed' ELSE 'n/a' END AS network,
    CASE
        WHEN NOT list_contains(resources, 'workspace') THEN 'n/a'
        WHEN status = 'PASSED' AND NOT keep_workspace THEN 'removed'
        ELSE 'retained'
    END AS workspace
FROM (
    SELECT *,
        [t.error FOR t IN teardown IF t.error IS NOT NULL] AS messages,
        [t.resource FOR t IN teardown] AS resources
    FROM runs JOIN run_rollup USING (run_id)
    WHERE teardown IS NOT NULL
)
