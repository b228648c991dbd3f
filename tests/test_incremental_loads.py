"""Tests for incremental loads into tables populated by earlier loads."""

from pathlib import Path

from changewarden.functions.times import iso_text
from changewarden.plans.logs.events import ingest_execution_logs
from changewarden.plans.repositories.checksums import refresh_content_cache
from changewarden.plans.rule_reports.ingest import ingest_rule_reports
from changewarden.plans.run_reports.branch_status import upsert_branch_status
from changewarden.plans.run_reports.ingest import ingest_run_reports
from changewarden.plans.run_reports.publish import publish_run_reports
from tests.comparing import assert_matches_sql, rows, read_output_table, values
from tests.estates import (
    at,
    run_report,
    log_line,
    repo_file,
    rule_report,
    run,
    step,
    write_estate,
)
from tests.stopping import stopped_while_writing


def report(status: str, day: int, *step_names: str) -> dict:
    steps = [{"name": name} for name in step_names]
    return {"status": status, "timestamp": f"2025-01-0{day}T09:00:00Z", "steps": steps}


def test_only_newer_valid_report_replaces_existing_steps(spark, estate, output):
    def ingest_report(body, **time_offset):
        data_dir = estate(run_reports=[run_report(body, received_at=at(**time_offset))])
        return rows(
            ingest_run_reports(spark, data_dir, output), "run_status", "step_name"
        )

    assert ingest_report(report("FAILED", 1, "a", "b")) == [
        ("FAILED", "a"),
        ("FAILED", "b"),
    ]
    assert ingest_report(report("PASSED", 2, "c"), days=2) == [("PASSED", "c")]
    assert ingest_report(report("ABORTED", 1, "older"), days=1) == [("PASSED", "c")]
    assert ingest_report('{"status": "FAI', days=3) == [("PASSED", "c")]
    assert ingest_report(report("ABORTED", 2), days=4) == [("ABORTED", None)]
    assert Path(output, "reported_steps/commit=000002/run_date=2025-01-02").is_dir()


def test_invalid_reports_are_quarantined_with_body_and_reason(spark, estate, output):
    bodies = [
        "[]",
        '{"status": "passed"}',
        '{"status": "PASSED", "timestamp": "today"}',
    ]
    reports = [run_report(body, report_id) for report_id, body in enumerate(bodies)]
    assert ingest_run_reports(spark, estate(run_reports=reports * 2), output).isEmpty()
    quarantined_df = read_output_table(spark, output, "quarantined_run_reports")
    assert rows(quarantined_df, "report_id", "defect", "body") == [
        (0, "invalid_body", bodies[0]),
        (1, "bad_status", bodies[1]),
        (2, "bad_timestamp", bodies[2]),
    ]


def test_branch_status_upsert_resumes_after_interruption(spark, awkward_dir, output):
    with stopped_while_writing(output, "merged_days", after_commits=2):
        upsert_branch_status(spark, awkward_dir, output, days_per_batch=1)
    assert read_output_table(spark, output, "merged_days").count() == 2

    resumed_df = upsert_branch_status(spark, awkward_dir, output, days_per_batch=2)

    assert_matches_sql(resumed_df, awkward_dir, "upsert_branch_status")
    assert read_output_table(spark, output, "merged_days").count() == 5


def test_merged_day_is_reprocessed_for_late_arriving_data(spark, estate, output):
    upsert_branch_status(
        spark, estate(run_reports=[run_report(report("FAILED", 5))]), output
    )
    data_dir = estate(
        run_reports=[run_report(report("PASSED", 1), 2, received_at=at(hours=-1))]
    )
    ((status, last_passed_at),) = rows(
        upsert_branch_status(spark, data_dir, output), "status", "last_passed_at"
    )
    assert (status, last_passed_at.day) == ("FAILED", 1)


def test_late_arriving_rule_report_replaces_absent_row(spark, estate, output, tmp_path):
    data_dir = estate(
        runs=[run(1), run(2)], rule_reports=[rule_report("ready {}", run_id=2)]
    )
    states = values(
        ingest_rule_reports(spark, data_dir, output), "load_state", "run_id"
    )
    assert states == ["absent", "invalid"]

    estate(
        rule_reports=[
            rule_report({"fileReport": [None, {"violations": [{}, {"line": 4}]}]})
        ]
    )
    ingest_rule_reports(spark, data_dir, output)
    no_reports_dir = write_estate(tmp_path / "next", runs=[run(1), run(3)])
    states = values(
        ingest_rule_reports(spark, no_reports_dir, output), "load_state", "run_id"
    )

    assert states == ["valid", "invalid", "absent"]
    violations_df = read_output_table(spark, output, "report_violations")
    assert rows(violations_df, "file_no", "violation_no", "line_no") == [
        (2, 1, None),
        (2, 2, 4),
    ]
    assert rows(
        read_output_table(spark, output, "quarantined_rule_reports"), "body"
    ) == [("ready {}",)]


def test_late_arriving_record_updates_stored_raw_line_timestamps(
    spark, output, tmp_path
):
    def make_record(line_no: int, second: int) -> dict:
        return log_line(line_no, f"[2025-03-04 09:15:0{second}]  INFO   ▸ x")

    first_dir = write_estate(
        tmp_path / "first", log_lines=[make_record(1, 2), log_line(3, "raw")]
    )
    next_dir = write_estate(
        tmp_path / "second", log_lines=[make_record(2, 7), log_line(4, "raw")]
    )
    assert (
        values(ingest_execution_logs(spark, first_dir, output), "logged_at", "line_no")
        == [at()] * 2
    )
    timestamps = values(
        ingest_execution_logs(spark, next_dir, output), "logged_at", "line_no"
    )
    assert timestamps == [at(), *[at(seconds=5)] * 3]


def test_cache_refresh_writes_only_new_or_changed_files(spark, output, tmp_path):
    def refresh_cache(folder: str, **contents: str) -> list[tuple]:
        files = [repo_file(path, content) for path, content in contents.items()]
        data_dir = write_estate(tmp_path / folder, repo_files=files)
        return rows(
            refresh_content_cache(spark, data_dir, output), "rel_path", "reason"
        )

    assert refresh_cache("first", a="1", b="1") == [("a", "absent"), ("b", "absent")]
    assert refresh_cache("same", a="1", b="1") == []
    assert refresh_cache("edited", a="1", b="2") == [("b", "changed")]
    assert values(
        read_output_table(spark, output, "content_cache"), "content", "rel_path"
    ) == ["1", "2"]


def test_republishing_overwrites_reports_only_for_input_runs(spark, output, tmp_path):
    publish_run_reports(
        spark, write_estate(tmp_path / "first", runs=[run(1), run(2)]), output
    )
    next_dir = write_estate(
        tmp_path / "next", runs=[run(2)], run_steps=[step(1, "sync", run_id=2)]
    )
    assert rows(publish_run_reports(spark, next_dir, output), "run_id") == [(2,)]
    published_df = read_output_table(spark, output, "published_reports")
    assert rows(published_df, "run_id", "status") == [(1, "ABORTED"), (2, "PASSED")]


def test_min_and_max_timestamps_round_trip(spark, estate, output):
    timestamps = ["0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z"]
    bodies = [{"status": "PASSED", "timestamp": timestamp} for timestamp in timestamps]
    data_dir = estate(
        run_reports=[run_report(body, i) for i, body in enumerate(bodies)]
    )
    loaded_df = ingest_run_reports(spark, data_dir, output).withColumn(
        "time", iso_text("started_at")
    )
    assert values(loaded_df, "time", "report_id") == timestamps
