"""Tests for run and script decisions against hard-coded results. All tokens are dummy values."""

from changewarden.plans.branches.base_branch import detect_base_branch
from changewarden.plans.repositories.changelogs import first_rollback_tag
from changewarden.plans.repositories.layout import MASTER_FOLDER, RULESET_FILE
from changewarden.plans.rule_reports.gate import gate_rule_reports
from changewarden.plans.runs.settings import DEFAULT_IMAGE, resolve_run_settings
from changewarden.plans.runs.steps import step_outcome
from changewarden.plans.runs.teardown import teardown_report
from changewarden.plans.runs.trends import failure_recovery_times
from changewarden.plans.runs.verdicts import run_rollup
from changewarden.plans.scripts.names import script_name_parts
from changewarden.plans.scripts.rollbacks import rollback_coverage
from tests.comparing import rows, values
from tests.estates import at, commit, repo, repo_file, rule_report, run, script, step


def test_build_passes_only_with_zero_exit_code_and_no_failure_in_output(spark, estate):
    cases = [
        ({"exit_code": 0, "trace": "BUILD SUCCESS"}, "PASSED"),
        ({"exit_code": 0, "trace": "[INFO] BUILD FAILURE"}, "FAILED"),
        ({"exit_code": 127}, "FAILED"),
        ({"exit_code": None}, "FAILED"),
        ({"exit_code": 1, "cancelled": True}, "ABORTED"),
    ]
    steps = [
        step(step_no, "sync", None, **fields)
        for step_no, (fields, _) in enumerate(cases)
    ]
    outcomes_df = step_outcome(spark, estate(run_steps=steps))
    assert values(outcomes_df, "status", "step_no") == [status for _, status in cases]


def test_run_rollup_aggregates_steps_into_verdict_and_exit_code(spark, estate):
    cases = [
        ({"sync": "PASSED", "cleanup": "FAILED"}, ("PASSED", 0)),
        ({"sync": "ABORTED", "cleanup": "PASSED"}, ("FAILED", 1)),
        ({"input-check": "FAILED"}, ("USAGE_ERROR", 2)),
        ({"cleanup": "PASSED"}, ("ABORTED", 130)),
    ]
    steps = [
        step(step_no, name, status, run_id=run_id)
        for run_id, (step_statuses, _) in enumerate(cases)
        for step_no, (name, status) in enumerate(step_statuses.items())
    ]
    result_df = run_rollup(
        spark, estate(runs=[run(run_id) for run_id in range(4)], run_steps=steps)
    )
    assert [row[1:3] for row in rows(result_df)] == [verdict for _, verdict in cases]


def test_quality_gate_accepts_only_pass_and_info_statuses(spark, estate):
    statuses = ["PASS", "INFO", "FAIL", "ERROR", "Pass", "", None]
    reports = [
        rule_report({"globalSummary": {"status": s}}, n) for n, s in enumerate(statuses)
    ]
    data_dir = estate(
        runs=[run(run_id) for run_id in range(len(statuses) + 1)],
        repo_files=[repo_file(RULESET_FILE, "")],
        rule_reports=reports,
    )
    outcomes = values(gate_rule_reports(spark, data_dir), "outcome", "run_id")
    assert outcomes == ["accepted"] * 2 + ["rejected"] * 5 + ["no_report"]


def test_rollback_tag_is_read_from_first_include_only(spark, estate):
    tags = "".join(
        f'<changeSet><tagDatabase tag="{tag}"/></changeSet>' for tag in ("", "7", "3")
    )
    includes = [
        ["db\\tagged.xml", "db/bare.xml"],
        ["db/bare.xml", "db/tagged.xml"],
        ["../x"],
        [],
    ]
    files = []
    for repo_id, paths in enumerate(includes):
        master_xml = "".join(f'<include file="{path}"/>' for path in paths)
        bodies = {
            f"{MASTER_FOLDER}/m.xml": master_xml,
            "db/tagged.xml": tags,
            "db/bare.xml": "",
        }
        files += [
            repo_file(path, f"<log>{body}</log>", repo_id)
            for path, body in bodies.items()
        ]
    data_dir = estate(repos=[repo(repo_id) for repo_id in range(5)], repo_files=files)
    assert rows(first_rollback_tag(spark, data_dir)) == [
        (0, "7", None),
        (1, None, "no_first_tag"),
        (2, None, "include_missing"),
        (3, None, "no_includes"),
        (4, None, "no_master"),
    ]


def test_base_branch_prefers_upstream_and_breaks_ties_by_naming_convention(
    spark, estate
):
    commits = [
        commit(1, refs=["main"]),
        commit(2, 1, refs=["qa", "origin/develop"]),
        commit(3, 2),
    ]
    runs = [
        run(1, head_commit_id=3, upstream="origin/fix/x\n"),
        run(2, head_commit_id=3),
        run(3),
    ]
    assert rows(detect_base_branch(spark, estate(git_commits=commits, runs=runs))) == [
        (1, "fix/x", "upstream", None),
        (2, "develop", "merge_base", 1),
        (3, None, "none", None),
    ]


def test_flags_override_detected_settings_and_ssh_requires_no_token(spark, estate):
    def parse_settings(*settings: str) -> list[dict]:
        return [
            dict(zip(("setting", "layer", "raw_value"), text.split()))
            for text in settings
        ]

    ssh_settings = parse_settings(
        "repo_url flag git@h.example:a", "token env made-up", "image env own"
    )
    runs = [
        run(1, upstream="origin/qa", settings=ssh_settings),
        run(
            2,
            upstream="origin/qa",
            settings=parse_settings("base_branch flag uat", "token prompt t"),
        ),
        run(3, settings=parse_settings("base_branch prompt main")),
    ]
    data_dir = estate(repos=[repo(origin_url="https://me:pw@h.example/a")], runs=runs)
    assert rows(resolve_run_settings(spark, data_dir).drop("token")) == [
        (1, "git@h.example:a", "qa", "own", None, None),
        (2, "https://<redacted>@h.example/a", "uat", DEFAULT_IMAGE, "prompt", None),
        (3, "https://<redacted>@h.example/a", "main", DEFAULT_IMAGE, None, "token"),
    ]


def test_workspace_is_retained_on_failure_or_when_requested(spark, estate):
    teardown = [
        {"resource": "workspace", "error": "old"},
        {"resource": "network", "error": "new"},
    ]
    runs = [run(n, teardown=teardown, keep_workspace=n == 2) for n in (1, 2, 3)]
    steps = [
        step(1, "sync", "FAILED" if n == 3 else "PASSED", run_id=n) for n in (1, 2, 3)
    ]
    report = rows(teardown_report(spark, estate(runs=runs, run_steps=steps)))
    assert {row[1:-1] for row in report} == {("FAILED", "new; old", "n/a", "removed")}
    assert [row[-1] for row in report] == ["removed", "retained", "retained"]


def test_failure_streak_ends_when_next_passing_run_completes(spark, estate):
    statuses = ["PASSED", "FAILED", "FAILED", "PASSED", "FAILED"]
    runs = [
        run(n, started_at=at(hours=n), ended_at=at(hours=n, seconds=1))
        for n in range(5)
    ]
    steps = [step(1, "sync", status, run_id=n) for n, status in enumerate(statuses)]
    streaks_df = failure_recovery_times(spark, estate(runs=runs, run_steps=steps))
    columns = "first_run_id", "failed_runs", "recovery_run_id", "recovery_ms"
    assert rows(streaks_df, *columns) == [(1, 2, 3, 7_201_000), (4, 1, None, None)]


def test_parses_script_names(spark, estate):
    expected = {
        "N0012_TA_DAILY_LEDGER.sql": ("N", 12, "TA", "DAILY_LEDGER", False, True),
        "old/u0001_ins_año_rb.SQL": ("U", 1, "INS", "año", True, True),
        "N0002_DDL_RB.sql": ("N", 2, "DDL", "RB", False, False),
        "N12_TA_X.sql": (None, None, None, None, None, False),
    }
    parts_df = script_name_parts(
        spark, estate(input_files=[script(path, "") for path in expected])
    )
    assert {row[1]: row[2:] for row in rows(parts_df)} == expected


def test_created_objects_must_be_dropped_by_matching_rollback_script(spark, estate):
    scripts = {
        "N0001_TA_A.sql": 'CREATE TABLE s."TA"; CREATE INDEX ix ON s.ta (id);',
        "n0001_ta_a_rb.sql": "DROP TABLE ta; DROP TYPE ty; -- DROP INDEX ix;",
        "N0002_TY_B.sql": "CREATE TYPE ty;",
    }
    data_dir = estate(input_files=[script(*file) for file in scripts.items()])
    assert rows(rollback_coverage(spark, data_dir)) == [
        (1, "N0001_TA_A.sql", "INDEX", "ix", True),
        (1, "N0002_TY_B.sql", "TYPE", "ty", False),
    ]
