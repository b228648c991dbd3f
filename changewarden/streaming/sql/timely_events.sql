-- The step events that arrived within an hour.
SELECT * FROM step_events WHERE arrived_at <= event_at + INTERVAL 1 HOUR
