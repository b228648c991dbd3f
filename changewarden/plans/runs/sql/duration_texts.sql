-- The readable form of every duration of a run or step.
SELECT ms,
    CASE
        WHEN ms < 1000 THEN ms || 'ms'
        WHEN ms < 60000 THEN ms // 1000 || 's'
        ELSE concat_ws(' ', ms // 60000 || 'm', nullif(ms // 1000 % 60, 0) || 's')
    END AS duration_text
FROM (SELECT total_ms AS ms FROM run_totals UNION SELECT duration_ms FROM run_steps)
