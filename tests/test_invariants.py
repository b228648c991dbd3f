"""Invariants that must hold for any dataset, tested mainly against the edge-case dataset."""

import pytest
from pyspark.sql import functions as F
from changewarden.plans.repositories.build_file import inject_jdbc_driver
from changewarden.plans.repositories.layout import PROPERTIES_FILE, read_profiles
from changewarden.plans.rule_reports.metrics import count_severities
from changewarden.plans.runs.statuses import CLEANUP, FAILED, PASSED
from changewarden.plans.runs.validation import (
    INPUT_TABLES,
    gather_evidence,
    compute_verdicts,
)
from changewarden.plans.runs.verdicts import with_verdicts
from changewarden.plans.workspaces.connection import patch_properties
from changewarden.sources.estate import Estate
from tests.comparing import rows
from tests.side_by_side import side_by_side


@pytest.fixture
def hostile(spark, awkward_dir) -> Estate:
    return Estate(spark, awkward_dir)


def test_inject_jdbc_driver_is_idempotent(hostile):
    once_df = inject_jdbc_driver(read_profiles(hostile))
    assert ("injected",) in rows(once_df, "pom_state")
    assert rows(inject_jdbc_driver(once_df), "repo_id", "pom") == rows(
        once_df, "repo_id", "pom"
    )


def test_patch_properties_is_idempotent(spark, medium_dir):
    runs_df, repo_files_df = map(
        Estate(spark, medium_dir).table, ("runs", "repo_files")
    )
    once_df = patch_properties(runs_df, repo_files_df)
    run_files_df = once_df.withColumns(
        {"repo_id": F.col("run_id"), "rel_path": F.lit(PROPERTIES_FILE)}
    )
    twice_df = patch_properties(
        runs_df.withColumn("repo_id", F.col("run_id")), run_files_df
    )
    assert rows(twice_df) == rows(once_df.withColumn("appended", F.lit(0)))


def test_cleanup_steps_do_not_affect_verdicts(hostile):
    runs_df = hostile.table("runs")
    steps_df = hostile.table("run_steps")
    is_cleanup = F.col("step_name") == CLEANUP
    failed_cleanup_df = steps_df.withColumn(
        "status", F.when(is_cleanup, FAILED).otherwise(F.col("status"))
    )
    baseline, with_failed_cleanup, without_cleanup = (
        rows(with_verdicts(runs_df, variant_df), "run_id", "status")
        for variant_df in (steps_df, failed_cleanup_df, steps_df.filter(~is_cleanup))
    )
    assert baseline == with_failed_cleanup == without_cleanup


def test_report_severity_counts_equal_sum_of_file_counts(hostile):
    counts_df = count_severities(hostile.table("rule_reports")).filter(
        "violation_count > 0"
    )
    totals_df = (
        counts_df.filter("file_no > 0")
        .groupBy("run_id", "severity")
        .sum("violation_count")
    )
    assert rows(totals_df) == rows(counts_df.filter("file_no = 0").drop("file_no"))


@pytest.mark.parametrize("lost", [name for name in INPUT_TABLES if name != "runs"])
@side_by_side
def test_no_run_passes_when_any_evidence_table_is_empty(spark, small_dir, lost):
    tables = {name: Estate(spark, small_dir).table(name) for name in INPUT_TABLES}
    evidence = gather_evidence(**tables | {lost: tables[lost].limit(0)})
    verdicts = rows(compute_verdicts(evidence), "status")
    assert len(verdicts) == tables["runs"].count() and (PASSED,) not in verdicts
