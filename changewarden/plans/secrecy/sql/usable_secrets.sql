-- The secrets of each run that are neither null nor empty, in order.
SELECT run_id, list_filter(secrets, lambda secret: secret <> '') AS secrets FROM runs
