"""Tests for the validation job and CLI, injecting one fault at a time into a valid repository."""

from pathlib import Path

import pytest

from changewarden import cli
from changewarden.plans.repositories.layout import (
    MASTER_FOLDER,
    PROPERTIES_FILE,
    RULESET_FILE,
)
from changewarden.plans.repositories.readiness import estate_readiness
from changewarden.plans.runs.validation import validate_runs
from tests.comparing import rows, read_output_table, values
from tests.estates import repo, repo_file, rule_report, run, script, step

VALID_FILES = {
    PROPERTIES_FILE: "# shop\r\nurl = jdbc:postgresql://prod/shop\r\nurl=jdbc:postgresql://b/c",
    RULESET_FILE: "ruleset: house",
    "pom.xml": "<plugin>example.dbtools schema-release-plugin</plugin>",
    f"{MASTER_FOLDER}/master.xml": '<log><include file="db\\first.xml"/></log>',
    "db/first.xml": '<log><changeSet><tagDatabase tag="210"/></changeSet></log>',
}


def case(files=None, content="SELECT 1;", report="PASS", sync=0, rollback=0) -> dict:
    return locals()


def tables(*cases: dict) -> dict[str, list[dict]]:
    """Build input tables with one repository and one run per case, with IDs starting at 0."""
    names = ("repos", "runs", "repo_files", "input_files", "rule_reports", "run_steps")
    table_rows = {name: [] for name in names}
    for case_id, params in enumerate(cases):
        files = VALID_FILES | (params["files"] or {})
        table_rows["repos"] += [repo(case_id)]
        table_rows["runs"] += [run(case_id, repo_id=case_id)]
        table_rows["repo_files"] += [
            repo_file(p, text, case_id) for p, text in files.items() if text
        ]
        if params["content"] != "":
            table_rows["input_files"] += [script("a.sql", params["content"], case_id)]
        summary = {"status": params["report"]}
        table_rows["rule_reports"] += [rule_report({"globalSummary": summary}, case_id)]
        table_rows["run_steps"] += [
            step(step_no, name, None, run_id=case_id, exit_code=params[name])
            for step_no, name in enumerate(("sync", "rollback"))
            if params[name] is not None
        ]
    return table_rows


def test_run_stops_at_first_failed_check(spark, estate, output):
    malformed_pom = (
        "<plugin>example.dbtools schema-release-plugin<dependencies></plugin>"
    )
    expected = [
        (case(), ("PASSED", 0, None, None, "210")),
        (
            case(content=""),
            ("USAGE_ERROR", 2, "input-check", "no_pending_scripts", None),
        ),
        (case({PROPERTIES_FILE: None}), ("FAILED", 1, "clone", "no_properties", None)),
        (
            case({PROPERTIES_FILE: "url=jdbc:oracle"}),
            ("FAILED", 1, "engine-guard", "oracle", None),
        ),
        (case(content=None), ("FAILED", 1, "overlay", "unreadable_script", None)),
        (
            case({"pom.xml": malformed_pom}),
            ("FAILED", 1, "pom-driver-inject", "malformed", None),
        ),
        (
            case({RULESET_FILE: None}),
            ("FAILED", 1, "pre-sync-validate", "no_ruleset", None),
        ),
        (
            case(report="pass", sync=1),
            ("FAILED", 1, "pre-sync-validate", "rejected", None),
        ),
        (case(sync=None), ("FAILED", 1, "sync", "not_recorded", None)),
        (
            case({"db/first.xml": "<log/>"}),
            ("FAILED", 1, "first-tag", "no_first_tag", None),
        ),
        (case(rollback=1), ("FAILED", 1, "rollback", "not_passed", "210")),
    ]
    validate_runs(spark, estate(**tables(*(params for params, _ in expected))), output)

    columns = (
        "run_id",
        "status",
        "exit_code",
        "stop_step",
        "stop_reason",
        "rollback_tag",
    )
    verdicts = rows(read_output_table(spark, output, "verdicts"), *columns)
    assert [verdict[1:] for verdict in verdicts] == [verdict for _, verdict in expected]
    assert Path(output, "verdicts/commit=000001/run_date=2025-03-04").is_dir()
    checks = read_output_table(spark, output, "checks")
    assert values(checks.filter("run_id = 0"), "status", "check_no") == ["PASSED"] * 9
    assert rows(
        checks.filter("run_id = 3"), "check_no", "step_name", "status", "reason"
    ) == [
        (1, "input-check", "PASSED", None),
        (2, "clone", "PASSED", None),
        (3, "engine-guard", "FAILED", "oracle"),
    ]


def test_conflicting_reports_produce_single_failed_verdict(spark, estate):
    estate(**tables(case()))
    data_dir = estate(rule_reports=tables(case(report="FAIL"))["rule_reports"])
    assert rows(validate_runs(spark, data_dir), "stop_step") == [("pre-sync-validate",)]


def test_readiness_findings_list_every_failed_check(spark, estate, output):
    invalid_case = case({RULESET_FILE: None, "pom.xml": None, "db/first.xml": None})
    estate_readiness(spark, estate(**tables(case(), invalid_case)), output)
    assert rows(
        read_output_table(spark, output, "readiness_findings"),
        "repo_id",
        "check",
        "problem",
    ) == [
        (1, "layout", "ruleset"),
        (1, "pom", "no_pom"),
        (1, "tag", "include_missing"),
    ]


def test_cli_exits_nonzero_for_failed_run_only_in_strict_mode(
    spark, estate, output, capsys
):
    data_dir = estate(**tables(case(), case(sync=1)))
    command = ["validate_runs", "--input", data_dir, "--output", output]
    assert cli.main(command) == 0
    assert cli.main([*command, "--strict"]) == 1
    capsys.readouterr()

    assert cli.main(["show", f"{output}/verdicts"]) == 0
    assert capsys.readouterr().out.count("not_passed") == 1
    assert cli.main(["compact", f"{output}/verdicts"]) == 0
    assert capsys.readouterr().out.split() == [
        f"{output}/verdicts/commit=00000{n}" for n in (1, 2)
    ]


def test_query_result_is_written_to_table_named_after_query(spark, small_dir, output):
    assert cli.main(["url_transport", "--input", small_dir, "--output", output]) == 0
    assert read_output_table(spark, output, "url_transport").count() == 8


def test_missing_tables_and_columns_are_usage_errors(spark, tmp_path, output, capsys):
    command = ["validate_runs", "--input", str(tmp_path), "--output", output]
    assert cli.main(command) == 2
    assert "table runs is missing" in capsys.readouterr().err

    spark.range(1).toDF("run_id").write.parquet(str(tmp_path / "runs.parquet"))
    assert cli.main(command) == 2
    assert "table runs lacks the columns: repo_id bigint" in capsys.readouterr().err
    assert not Path(output).exists()


def test_job_requires_output_argument(small_dir):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["validate_runs", "--input", small_dir])
