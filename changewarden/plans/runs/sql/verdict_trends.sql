-- Verdicts by team and week, with all subtotals.
SELECT ['team_week', 'team', 'week', 'all'][grouping(owner, monday) + 1] AS grain,
    coalesce(owner, '(all)') AS team,
    coalesce(monday, '(all)') AS week_label,
    count(*) AS run_count,
    count(*) FILTER (status = 'PASSED') AS passed,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status = 'USAGE_ERROR') AS usage_errors,
    count(*) FILTER (status = 'ABORTED') AS aborted,
    passed / nullif(passed + failed, 0) AS pass_rate
FROM (
    SELECT status, coalesce(team, '(none)') AS owner,
        strftime(date_trunc('week', started_at AT TIME ZONE 'UTC'), '%Y-%m-%d') AS monday
    FROM runs JOIN run_rollup USING (run_id) LEFT JOIN repos USING (repo_id)
)
GROUP BY CUBE (owner, monday)
