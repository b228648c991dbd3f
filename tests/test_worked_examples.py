"""Tests that compare query results on a small synthetic dataset with hand-written expected values."""

import hashlib

import pytest

from changewarden.entry_points import discover_entry_points
from changewarden.plans.repositories.layout import (
    MASTER_FOLDER,
    PROPERTIES_FILE,
    RULESET_FILE,
)
from tests.comparing import rows, read_output_table
from tests.estates import (
    at,
    log_line,
    repo,
    repo_file,
    rule,
    rule_report,
    run,
    script,
    step,
    write_estate,
)

MASTER = f"{MASTER_FOLDER}/Z.XML"
FILES = {
    PROPERTIES_FILE: "#a=b\r\nurl = jdbc:postgresql://a\nurl=jdbc:postgresql://b\npassword=old\n",
    RULESET_FILE: "# threshold: 1\nthreshold: 80 # lenient\r\n",
    "pom.xml": "<plugin>example.dbtools schema-release-plugin</plugin>",
    MASTER: '<log><include file="one.xml"/></log>',
    f"{MASTER_FOLDER}/a.xml": None,
    "one.xml": '<log><changeSet><tagDatabase tag="210"/></changeSet></log>',
    "N0001_TA_OLD.sql": "CREATE SCHEMA shop; CREATE ROLE clerk; GRANT ALL ON t TO Reader, clerk;",
}
OTHER_FILES = {"a.sql": "CREATE USER reader;", "a/b": "é"}
MINOR = {"ruleId": "R1", "severity": "minor", "message": "m", "line": 3, "solution": 5}
BLOCKER = {
    "ruleId": "R2",
    "severity": "BLOCKER",
    "column": 2,
    "offendingStatement": "DROP x",
}


def format_log_record(level: str, message: str, attributes: str) -> str:
    return f"[2025-03-04 09:15:02]  {level:5}  ▸ {message}    {attributes}"


def tables() -> dict[str, list[dict]]:
    """Build sample tables: run 1 passes, run 2 is its failed rerun, run 3 (another developer) has no report."""
    token = {"setting": "token", "layer": "env", "raw_value": " made-up-token\n"}
    workspace = [{"resource": "workspace"}]
    lines = [
        "[ERROR] early 1",
        format_log_record("INFO", "step.start", "step=clone"),
        '[ERROR] no "x" at 12 with made-up-token',
        "[WARNING] sesame",
        format_log_record(
            "ERROR", "step failed", 'step=clone duration_ms=7 error="a \\"sesame\\""'
        ),
        format_log_record("INFO", "step.start", "step=cleanup"),
    ]
    reported_metrics = {"violationsBySeverity": {"minor": 1, "major": 2}}
    failed_file_report = {
        "fileName": "b.sql",
        "status": "FAIL",
        "violations": [MINOR, BLOCKER],
    }
    entries = [("./pom.xml", 5), ("x/../pom.xml", 7), ("new", 1), ("../out", 100)]
    return {
        "repos": [
            repo(
                1,
                team="red",
                origin_url=" https://me:url-pw@host/r\n",
                base_branch="main",
            ),
            repo(2, origin_url="/srv/r"),
        ],
        "repo_files": [
            *(repo_file(*file) for file in FILES.items()),
            *(repo_file(*file, repo_id=2) for file in OTHER_FILES.items()),
        ],
        "runs": [
            run(1),
            run(
                2,
                ended_at=None,
                secrets=["", "sesame"],
                settings=[token],
                teardown=workspace,
            ),
            run(
                3,
                developer="dev_b",
                started_at=at(days=7),
                ended_at=at(days=7, minutes=2),
            ),
        ],
        "input_files": [
            *(script("n0001_ta_new.sql", "DELETE FROM Stock;", n) for n in (1, 2, 3)),
            script("N0001_TA_NEW_RB.sql", "CREATE TABLE TAX ();", 3),
        ],
        "rule_catalog": [rule("R1", "DELETE")],
        "rule_reports": [
            rule_report(
                {
                    "globalSummary": {"status": "PASS"},
                    "fileReport": [{"fileName": "b.sql", "violations": [MINOR]}],
                }
            ),
            *[
                rule_report(
                    {
                        "fileReport": [
                            {},
                            failed_file_report | {"summaryMetrics": reported_metrics},
                        ]
                    },
                    2,
                )
            ]
            * 2,
        ],
        "run_steps": [
            *[step(1, "sync", None, exit_code=0, duration_ms=900)] * 2,
            step(2, "rollback", None, exit_code=0, duration_ms=900),
            step(
                1,
                "preflight",
                run_id=2,
                trace="x HEAD is now at 1\n HEAD is now at 2 \r\n",
            ),
            step(
                3,
                "clone",
                "FAILED",
                run_id=2,
                error="sesame sesame",
                trace="made-up-token",
            ),
            step(4, "tidy", run_id=2),
            step(1, "preflight", run_id=3),
            step(2, "cleanup", "FAILED", run_id=3),
        ],
        "log_lines": [log_line(n, line, run_id=2) for n, line in enumerate(lines, 1)]
        * 2,
        "archive_entries": [
            {
                "run_id": 2,
                "entry_no": n,
                "entry_name": name,
                "kind": "file",
                "size_bytes": size,
            }
            for n, (name, size) in enumerate(entries, 1)
        ],
    }


def wrap_in_exception_handler(statement: str, error: str = "duplicate_object") -> str:
    return (
        f"DO $$\nBEGIN\n  {statement};\nEXCEPTION WHEN {error} THEN\n  NULL;\nEND\n$$;"
    )


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    return write_estate(tmp_path_factory.mktemp("example"), **tables())


def test_passing_verdict_requires_threshold_and_readable_scripts(spark, estate, output):
    rulesets = [
        None,
        "threshold:\n5\n threshold: 5\nthreshold: 5%",
        "threshold:0",
        "threshold: 0",
    ]
    content = "alter USER x PASSWORD 'made-up'"
    data_dir = estate(
        runs=[run(n, repo_id=n) for n in range(4)],
        repo_files=[
            repo_file(RULESET_FILE, text, n) for n, text in enumerate(rulesets)
        ],
        input_files=[
            script("a.sql", content, 0),
            script("a.sql", "", 1),
            script("a.sql", None, 3),
        ],
    )
    verdicts = discover_entry_points()["ruleset_verdicts"](spark, data_dir, output)
    assert rows(verdicts, "run_id", "verdict") == list(
        enumerate(["no_ruleset", "bad_ruleset", "no_scripts", "unreadable_script"])
    )
    assert rows(
        read_output_table(spark, output, "ruleset_violations"), "excerpt", "solution"
    ) == [("alter USER x PASSWORD '...'", "Write the word in upper case.")]
