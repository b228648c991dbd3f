-- The wall-clock time of each run.
SELECT run_id, (epoch_us(ended_at) - epoch_us(started_at)) // 1000 AS total_ms FROM runs
