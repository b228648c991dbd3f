"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
from datetime import timedelta
from functools import partial
from itertools import batched
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from changewarden.entry_points import discover_entry_points
from changewarden.errors import UsageError
from changewarden.storage.folders import Location
from changewarden.streaming.failure_windows import stream_failure_windows
from changewarden.streaming.log_fanout import stream_log_fanout
from changewarden.streaming.open_runs import stream_open_runs
from changewarden.streaming.retry_sessions import stream_retry_sessions
from changewarden.streaming.rules_gate import stream_rules_gate
from changewarden.streaming.runner import Pace
from changewarden.streaming.step_pairs import stream_step_pairs
from tests.awkward_estate import generate_edge_case_tables
from tests.comparing import assert_matches_sql, rows, read_output_table
from tests.estates import at, event, log_line, rule_report, run, write_estate
from tests.side_by_side import side_by_side
from tests.stopping import stopped_while_writing

# Stream name -> (source table, last output table it writes).
STREAMS = {
    "stream_step_pairs": ("step_events", "step_pairs"),
    "stream_open_runs": ("step_events", "open_runs"),
    "stream_failure_windows": ("step_events", "hourly_failures"),
    "stream_retry_sessions": ("step_events", "retry_sessions"),
    "stream_log_fanout": ("log_lines", "file_log"),
    "stream_rules_gate": ("rule_reports", "live_decisions"),
}


@pytest.mark.parametrize("name", STREAMS)
@side_by_side
def test_batching_and_restarts_do_not_change_result(spark, shared_folder, name):
    folder = shared_folder / name
    estate = partial(write_estate, folder / "estate")
    output = str(folder / "output")
    (source, last_table), job, tables = (
        STREAMS[name],
        discover_entry_points()[name],
        generate_edge_case_tables(seed=2),
    )
    *initial_batches, last_batch = batched(tables[source], len(tables[source]) // 4 + 1)
    data_dir = estate(runs=tables["runs"])
    single_file_config = Pace(files_per_batch=1)
    for batch in initial_batches:
        estate(**{source: list(batch)})

    with stopped_while_writing(output, last_table, after_commits=2):
        job(spark, data_dir, output, single_file_config)
    assert_matches_sql(job(spark, data_dir, output, single_file_config), data_dir, name)

    estate(**{source: list(last_batch)})
    assert_matches_sql(job(spark, data_dir, output), data_dir, name)
    assert_matches_sql(job(spark, data_dir, output), data_dir, name)


@pytest.fixture
def eager_merges(monkeypatch):
    monkeypatch.setattr("changewarden.storage.tables.COMMITS_PER_MERGE", 2)


@pytest.mark.usefixtures("eager_merges")
@pytest.mark.parametrize("name", STREAMS)
@side_by_side
def test_merging_commits_does_not_change_result(spark, shared_folder, name):
    estate = partial(write_estate, shared_folder / f"merged_{name}")
    source = STREAMS[name][0]
    tables = generate_edge_case_tables(seed=4)
    data_dir = estate(runs=tables["runs"], **{source: tables[source][::3]})
    for start in (1, 2):
        estate(**{source: tables[source][start::3]})
    result = discover_entry_points()[name](
        spark, data_dir, None, Pace(files_per_batch=1)
    )
    assert_matches_sql(result, data_dir, name)


def test_file_count_and_directory_listings_stay_low_over_many_batches(
    spark, estate, output, monkeypatch
):
    for run_id in range(32):
        data_dir = estate(
            log_lines=[log_line(1, "x", run_id=run_id), log_line(1, "x", run_id=0)]
        )
    list_names, list_calls = Location.names, []
    monkeypatch.setattr(
        Location,
        "names",
        lambda folder: list_calls.append(folder) or list_names(folder),
    )

    counts = stream_log_fanout(spark, data_dir, output, Pace(files_per_batch=1))

    assert rows(counts, "line_count") == [(1,)] * 64 and len(list_calls) < 8
    assert len(read_output_table(spark, output, "file_log").inputFiles()) == 4


def test_pairs_step_events_across_midnight_and_counts_late_events(
    spark, estate, output
):
    before_midnight = at(hours=14, minutes=40)
    after_midnight = at(hours=14, minutes=50)
    stream_step_pairs(
        spark, estate(step_events=[event("sync", False, before_midnight)]), output
    )
    late_event = event("clone", True, at(), arrived_at=after_midnight)
    data_dir = estate(
        step_events=[
            event("sync", True, after_midnight, failed=True),
            late_event,
            late_event,
        ]
    )

    pairs = stream_step_pairs(spark, data_dir, output)

    assert rows(pairs) == [
        (1, "sync", before_midnight, after_midnight, "FAILED", 600_000)
    ]
    counts = read_output_table(spark, output, "late_events")
    assert rows(counts.agg(F.sum("late_events"))) == [(2,)]


def test_out_of_order_files_cause_no_data_loss_across_restart(spark, estate, output):
    late_event = event("overlay", True, at(), arrived_at=at(days=1))
    estate(step_events=[event("sync", True, at(days=9)), late_event])
    data_dir = estate(
        step_events=[event("sync", False, at()), event("clone", True, at()), late_event]
    )
    with stopped_while_writing(output, "step_pairs", after_commits=1):
        stream_step_pairs(spark, data_dir, output, Pace(files_per_batch=1))

    pairs = stream_step_pairs(spark, data_dir, output, Pace(files_per_batch=1))

    assert rows(pairs, "step_name", "duration_ms") == [
        ("clone", None),
        ("sync", 9 * 86_400_000),
    ]
    assert rows(
        read_output_table(spark, output, "late_events").agg(F.sum("late_events"))
    ) == [(2,)]


@pytest.mark.parametrize("name", STREAMS)
@side_by_side
def test_empty_source_directory_returns_empty_result(spark, shared_folder, name):
    folder = shared_folder / f"bare_{name}"
    data_dir = write_estate(folder)
    (folder / f"{STREAMS[name][0]}.parquet/part-000.parquet").unlink()
    assert discover_entry_points()[name](spark, data_dir).isEmpty()


def test_reads_new_file_with_old_modification_time(spark, estate, output):
    stream_rules_gate(spark, estate(rule_reports=[rule_report("{}", run_id=1)]), output)
    data_dir = estate(rule_reports=[rule_report("{}", run_id=2)])
    os.utime(
        Path(data_dir, "rule_reports.parquet/part-001.parquet"), (at().timestamp(),) * 2
    )
    assert rows(stream_rules_gate(spark, data_dir, output), "run_id") == [(1,), (2,)]


def test_closed_run_is_removed_and_never_reopened(spark, estate, output):
    def process_events(*events):
        runs = stream_open_runs(spark, estate(step_events=list(events)), output)
        return rows(runs, "run_id", "run_state")

    start_events = [event("clone", False, at(), run_id=run_id) for run_id in (1, 2)]
    assert process_events(*start_events) == [(1, "open"), (2, "open")]
    assert process_events(event("cleanup", True, at(minutes=30))) == [(2, "open")]
    assert process_events(event("sync", True, at(minutes=31))) == [(2, "stale")]
    assert process_events(event("clone", True, at())) == [(2, "stale")]


def test_redelivered_finish_event_is_not_counted_as_late(spark, estate, output):
    finish_event = event("sync", True, at(), failed=True)
    stream_failure_windows(spark, estate(step_events=[finish_event]), output)
    redelivered = finish_event | {"arrived_at": at(days=9)}
    data_dir = estate(step_events=[redelivered, redelivered | {"run_id": 2}])
    metrics = stream_failure_windows(spark, data_dir, output)
    assert rows(metrics, "finished", "failures", "late_count") == [(1, 1, 1)]


def test_out_of_order_event_merges_two_sessions(spark, estate, output):
    initial_events = [
        event("sync", True, at(), failed=True),
        event("sync", True, at(minutes=50), run_id=2),
    ]
    data_dir = estate(runs=[run(1), run(2)], step_events=initial_events)
    assert stream_retry_sessions(spark, data_dir, output).count() == 2

    estate(
        step_events=[event("cleanup", True, at(minutes=25), arrived_at=at(minutes=55))]
    )
    assert rows(stream_retry_sessions(spark, data_dir, output)) == [
        (1, "dev_a", at(), at() + timedelta(minutes=50), 2, 1)
    ]


def test_console_sink_failure_prevents_file_sink_write(spark, estate, output):
    with stopped_while_writing(output, "console_log"):
        stream_log_fanout(spark, estate(log_lines=[log_line(1, "x")]), output)
    assert not Path(output, "file_log").exists()


def test_console_sink_log_level_is_configurable(spark, estate, output):
    records = [f"[2025-03-04 09:15:02]  {level}  ▸ x" for level in ("INFO ", "WARN ")]
    data_dir = estate(
        log_lines=[log_line(n, line) for n, line in enumerate([*records, None])]
    )
    stream_log_fanout(spark, data_dir, output, log_level="WARN")
    assert rows(read_output_table(spark, output, "console_log"), "line") == [
        (None,),
        (records[1],),
    ]
    with pytest.raises(UsageError):
        stream_log_fanout(spark, data_dir, output, log_level="LOUD")


def test_report_is_stored_before_decision_and_decision_is_immutable(
    spark, estate, output
):
    data_dir = estate(rule_reports=[rule_report("cut {")])
    with stopped_while_writing(output, "live_decisions"):
        stream_rules_gate(spark, data_dir, output)
    assert rows(read_output_table(spark, output, "arrived_reports"), "body") == [
        ("cut {",)
    ]

    passing_report = {"globalSummary": {"status": "PASS"}}
    estate(rule_reports=[rule_report(passing_report, received_at=at(days=1))])
    assert rows(stream_rules_gate(spark, data_dir, output), "outcome") == [
        ("no_report",)
    ]
