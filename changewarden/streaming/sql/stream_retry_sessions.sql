-- Each developer's sessions on a repository.
WITH paced AS (
    SELECT repo_id, developer, run_id, event_at, done AND failed AND step_name <> 'cleanup' AS fails,
        event_at > lag(event_at) OVER (PARTITION BY repo_id, developer ORDER BY event_at)
            + INTERVAL 30 MINUTE AS follows_pause
    FROM timely_events JOIN runs USING (run_id)
    WHERE developer IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY repo_id, developer ORDER BY event_at)
            AS session_no
    FROM paced
)
SELECT repo_id, developer, min(event_at) AS session_start, max(event_at) AS session_end,
    count(DISTINCT run_id) AS run_count, count(DISTINCT run_id) FILTER (fails) AS failed_runs
FROM numbered
GROUP BY repo_id, developer, session_no
