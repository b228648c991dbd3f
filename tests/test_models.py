"""Evaluate forecasts on held-out runs and clustering on failures with known causes."""

import math
import statistics
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from changewarden.plans.models.failure_clusters import cluster_failure_traces
from changewarden.plans.models.sync_examples import with_features
from changewarden.plans.models.sync_forecasts import (
    TRAIN_BEFORE,
    forecast_failures,
    predict_sync_duration,
    predict_sync_failure,
)
from changewarden.sources.estate import Estate
from tests.comparing import STATEMENTS, query_duckdb, rows, read_output_table, values
from tests.estates import at, run, step


def test_failure_forecasts_meet_auc_threshold_on_held_out_runs(
    spark, large_dir, output
):
    forecasts = rows(predict_sync_failure(spark, large_dir, output))
    positives, negatives = (
        [p for _, label, p in forecasts if label is target] for target in (True, False)
    )
    auc = statistics.fmean((a > b) + (a == b) / 2 for a in positives for b in negatives)

    assert len(forecasts) >= 500 and auc >= 0.75
    metrics = read_output_table(spark, output, "sync_failure_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)
    assert Path(metrics.model, "shared").is_dir()


def test_duration_forecasts_outperform_training_median_baseline(
    spark, large_dir, output
):
    median_sql = f"""
        SELECT median(duration_ms) FROM ({STATEMENTS["settled_steps"]}) JOIN runs USING (run_id)
        WHERE step_name = 'sync' AND status = 'PASSED' AND started_at < '{TRAIN_BEFORE}'"""
    median = query_duckdb(large_dir, median_sql)[0][0].as_py()
    forecasts = rows(predict_sync_duration(spark, large_dir, output))
    error = statistics.fmean(
        abs(math.log1p(p) - math.log1p(ms)) for _, ms, p in forecasts
    )
    baseline = statistics.fmean(
        abs(math.log1p(median) - math.log1p(ms)) for _, ms, _ in forecasts
    )

    assert len(forecasts) >= 500 and error <= 0.75 * baseline
    metrics = read_output_table(spark, output, "sync_duration_quality").first()
    assert (metrics.log_error, metrics.baseline_log_error) == pytest.approx(
        (error, baseline), 0.01
    )


@pytest.mark.parametrize("predict", [predict_sync_failure, predict_sync_duration])
def test_held_out_labels_do_not_leak_into_forecasts(spark, medium_dir, estate, predict):
    tables = {
        name: pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()[::-1]
        for name in ("runs", "input_files", "run_steps")
    }
    cutoff = datetime.fromisoformat(TRAIN_BEFORE)
    held_out_run_ids = {
        row["run_id"] for row in tables["runs"] if row["started_at"] >= cutoff
    }
    for row in tables["run_steps"]:
        if row["run_id"] in held_out_run_ids:
            row |= {"status": "PASSED", "duration_ms": 1}

    original, perturbed = (
        {run_id: forecast for run_id, _, forecast in rows(predict(spark, data_dir))}
        for data_dir in (medium_dir, estate(**tables))
    )
    assert original and original.items() <= perturbed.items()


def test_saved_model_scores_runs_without_steps(spark, medium_dir, output):
    held_out_forecasts = rows(
        predict_sync_failure(spark, medium_dir, output), "run_id", "failure_probability"
    )
    model_dir = read_output_table(spark, output, "sync_failure_quality").first().model
    runs_df, input_files_df = map(
        Estate(spark, medium_dir).table, ("runs", "input_files")
    )

    scored_df = forecast_failures(with_features(runs_df, input_files_df), model_dir)

    forecasts = rows(scored_df, "run_id", "failure_probability")
    assert len(forecasts) == runs_df.count() and set(held_out_forecasts) < set(
        forecasts
    )


def test_produces_forecasts_with_empty_training_set(spark, estate):
    data_dir = estate(runs=[run(started_at=at(days=60))], run_steps=[step(1, "sync")])
    assert 0 < predict_sync_failure(spark, data_dir).first().failure_probability < 1
    assert 0 < predict_sync_duration(spark, data_dir).first().predicted_ms < math.inf


def test_failures_cluster_by_cause_ignoring_variable_tokens(spark, estate, output):
    # Synthetic failure messages, each with a different kind of variable token.
    templates = [
        '[ERROR] no relation called "{word}" after {number} ms',
        "[ERROR] the lock is held by {word} until further notice",
        "[ERROR] cannot open /srv/{word}/N{number}_TA_{word}.sql with made-up-token",
    ]
    steps = [
        step(
            template_no,
            "sync",
            "FAILED",
            run_id=run_id,
            trace=f"[INFO] {word}\n" * 300
            + template.format(word=word, number=run_id)
            + "\n[ERROR] stop",
        )
        for template_no, template in enumerate(templates)
        for run_id, word in enumerate(["ann", "bo", "cy", "dee", "eli"])
    ]
    runs = [run(run_id, secrets=["made-up-token"]) for run_id in range(5)]
    data_dir = estate(runs=runs, run_steps=[*steps, *steps, step(9, "clone")])

    clusters_df = cluster_failure_traces(spark, data_dir, output)

    assert rows(clusters_df, "example_step_no", "cause", "failure_count") == [
        (0, 'no relation called "?" after # ms', 5),
        (1, "the lock is held by <*> until further notice", 5),
        (2, "cannot open <*> with [REDACTED]", 5),
    ]
    members_df = read_output_table(spark, output, "failure_cluster_members")
    assert members_df.select("step_no", "cluster_id").distinct().count() == 3


def test_failures_without_output_cluster_by_exit_code(spark, estate):
    exit_codes = [137, 127, 137, 139, 143]
    steps = [step(n, "sync", None, exit_code=code) for n, code in enumerate(exit_codes)]
    clusters_df = cluster_failure_traces(spark, estate(run_steps=steps))
    assert values(clusters_df, "failure_count", "cause") == [1, 2, 1, 1]


def test_same_trace_cause_forms_one_cluster_regardless_of_error_message(spark, estate):
    # Synthetic access errors, preceded by a line that both successful and failed clones log.
    errors = ["could not fetch", "bad token given", None]
    steps = [
        step(
            n,
            "clone",
            "FAILED",
            error=error,
            trace=f"try {n}\naccess refused for https://h/{n}",
        )
        for n, error in enumerate(errors)
    ]
    data_dir = estate(run_steps=[*steps, step(9, "clone", trace="try 1")])
    clusters_df = cluster_failure_traces(spark, data_dir)
    assert rows(clusters_df, "cause", "failure_count") == [
        ("access refused for <*>", 3)
    ]


def test_generic_error_header_is_not_selected_as_cause(spark, estate):
    # Synthetic errors that share a header line.
    causes = ["disk full", "lock held", "no such role", "syntax broken"]
    steps = [
        step(n, "sync", "FAILED", trace=f"[ERROR] the goal failed\n[ERROR] {cause}")
        for n, cause in enumerate(causes * 2)
    ]
    clusters_df = cluster_failure_traces(spark, estate(run_steps=steps))
    assert rows(clusters_df, "cause", "failure_count") == [
        (cause, 2) for cause in causes
    ]
