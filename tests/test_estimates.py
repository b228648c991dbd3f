"""Tests that sketch-based estimates stay within their documented error bounds."""

import math

from changewarden.plans.runs.durations import PERCENTILES, step_duration_percentiles
from changewarden.plans.scripts.corpus import distinct_scripts_estimate
from tests.comparing import STATEMENTS, query_duckdb, rows


def test_percentile_rank_error_is_within_half_a_percent(spark, large_dir, awkward_dir):
    exact_sql = f"""
        SELECT step_name, list(duration_ms ORDER BY duration_ms) AS durations
        FROM ({STATEMENTS["settled_steps"]}) WHERE status = 'PASSED' GROUP BY step_name"""
    for data_dir in (large_dir, awkward_dir):
        groups = query_duckdb(data_dir, exact_sql).to_pylist()
        durations_by_step = {group["step_name"]: group["durations"] for group in groups}
        for name, count, max_duration, *estimates in rows(
            step_duration_percentiles(spark, data_dir)
        ):
            durations = durations_by_step.pop(name)
            assert (count, max_duration) == (len(durations), durations[-1])
            for percentile, estimate in zip(PERCENTILES, estimates, strict=True):
                min_rank = max(math.floor((percentile - 0.5) / 100 * count), 1)
                max_rank = math.ceil((percentile + 0.5) / 100 * count)
                assert estimate in durations[min_rank - 1 : max_rank]
        assert not durations_by_step


def test_distinct_script_estimate_is_within_five_percent(spark, large_dir, awkward_dir):
    exact_sql = f"""
        SELECT coalesce(week, 'all'), count(*), count(DISTINCT content)
        FROM (
            SELECT content, date_trunc('week', started_at AT TIME ZONE 'UTC')::DATE::TEXT AS week
            FROM ({STATEMENTS["pending_scripts"]}) JOIN runs USING (run_id)
            WHERE content IS NOT NULL
        )
        GROUP BY ROLLUP (week) ORDER BY 1"""
    for data_dir in (large_dir, awkward_dir):
        exact_counts = [
            tuple(row.values()) for row in query_duckdb(data_dir, exact_sql).to_pylist()
        ]
        estimates = rows(distinct_scripts_estimate(spark, data_dir))
        for actual, expected in zip(estimates, exact_counts, strict=True):
            assert actual[:2] == expected[:2]
            assert abs(actual[2] - expected[2]) <= max(2, 0.05 * expected[2])
