-- Finishes, failures and late finishes per hour and step.
WITH finishes AS (
    SELECT step_name, failed, event_at, min(arrived_at) > event_at + INTERVAL 1 HOUR AS is_late
    FROM step_events
    WHERE done
    GROUP BY run_id, step_name, failed, event_at
)
SELECT time_bucket(INTERVAL 1 HOUR, event_at) AS window_start, step_name,
    count(*) FILTER (NOT is_late) AS finished,
    count(*) FILTER (NOT is_late AND failed) AS failures,
    count(*) FILTER (is_late) AS late_count,
    failures / nullif(finished, 0) AS failure_rate
FROM finishes
GROUP BY window_start, step_name
