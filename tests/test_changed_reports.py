"""Tests for rerunning jobs after a synthetic rule report has changed."""

from changewarden.plans.repositories.layout import RULESET_FILE
from changewarden.plans.rule_reports.gate import gate_rule_reports
from changewarden.plans.rule_reports.ingest import ingest_rule_reports
from tests.comparing import rows, read_output_table
from tests.estates import repo_file, rule_report, run, write_estate

FAILING_REPORT = {
    "globalSummary": {"status": "FAIL"},
    "fileReport": [{"violations": [{}]}],
}
PASSING_REPORT = {
    "globalSummary": {"status": "PASS"},
    "_seal": "a field like any other",
}


def rerun_with_changed_reports(job, spark, base_dir):
    """Run the job twice: run 1 changes from FAIL to PASS, and run 2 is only in the first input."""
    tables = {"runs": [run()], "repo_files": [repo_file(RULESET_FILE, "")]}
    initial_reports = [rule_report(FAILING_REPORT, n) for n in (1, 2)]
    updated_reports = [rule_report(PASSING_REPORT)]
    job(
        spark,
        write_estate(base_dir / "a", rule_reports=initial_reports, **tables),
        str(base_dir),
    )
    return job(
        spark,
        write_estate(base_dir / "b", rule_reports=updated_reports, **tables),
        str(base_dir),
    )


def test_gate_evidence_retains_all_report_versions(spark, tmp_path):
    assert rows(
        rerun_with_changed_reports(gate_rule_reports, spark, tmp_path), "outcome"
    ) == [("accepted",)]
    assert rows(read_output_table(spark, tmp_path, "gate_evidence"), "run_id") == [
        (1,),
        (1,),
        (2,),
    ]


def test_reingestion_updates_report_summary_and_violations(spark, tmp_path):
    reports_df = rerun_with_changed_reports(ingest_rule_reports, spark, tmp_path)
    assert rows(reports_df, "run_id", "violation_count") == [(1, 0), (2, 1)]
    assert rows(read_output_table(spark, tmp_path, "report_violations"), "run_id") == [
        (2,)
    ]
