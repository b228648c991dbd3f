"""Small cases with hard-coded results, to catch bugs shared by the plans and the reference SQL."""

import json

import pytest

from changewarden.plans.logs.events import log_attributes
from changewarden.plans.repositories.build_file import inject_jdbc_driver
from changewarden.plans.repositories.checksums import tree_checksums, tree_fingerprints
from changewarden.plans.repositories.layout import PROPERTIES_FILE
from changewarden.plans.repositories.properties import engine_decision
from changewarden.plans.repositories.remotes import url_transport
from changewarden.plans.rule_reports.gate import gate_message
from changewarden.plans.rule_reports.metrics import rule_metrics, rule_score
from changewarden.plans.run_reports.publish import publish_execution_logs
from changewarden.plans.runs.settings import strip_control_text
from tests.comparing import rows, values
from tests.estates import log_line, repo, repo_file, rule_report, run, step


@pytest.fixture
def repositories(estate):
    """Return a factory that writes one repository per file content, stored at the given path."""

    def write_repos(rel_path: str, contents) -> str:
        files = [
            repo_file(rel_path, text, repo_id) for repo_id, text in enumerate(contents)
        ]
        return estate(
            repos=[repo(repo_id) for repo_id in range(len(files))], repo_files=files
        )

    return write_repos


@pytest.fixture
def failed_run(estate) -> str:
    # The token is a dummy test value.
    return estate(
        repos=[
            repo(
                origin_url="https://me:tok123@git.example/shop.git", base_branch="main"
            )
        ],
        runs=[run(secrets=["tok123"])],
        run_steps=[
            step(1, "preflight", duration_ms=16, error=""),
            step(
                4,
                "sync",
                None,
                exit_code=0,
                duration_ms=26_000,
                trace="tok123\nBUILD FAILURE\n",
            ),
        ],
    )


def test_engine_decision_returns_expected_reject_reasons(spark, repositories):
    expected = {
        "url=jdbc:postgresql://h/db": None,
        "url=jdbc:db://placeholder\ndriver=org.postgresql.Driver": None,
        "url=jdbc:oracle:thin:@h\ndriver=org.postgresql.Driver": "ambiguous",
        "url=jdbc:postgresql://h/db\ndriver=oracle.jdbc.OracleDriver": "oracle",
        "url=jdbc:postgresql://h/db\nurl=https://a.SnowflakeComputing.com": "snowflake",
        "#url=jdbc:postgresql://h/db\nurl=jdbc:db2://h": "unknown",
        None: "no_properties",
    }
    result_df = engine_decision(spark, repositories(PROPERTIES_FILE, expected))
    assert values(result_df, "reject_reason", "repo_id") == list(expected.values())


def test_detects_ssh_urls(spark, estate):
    ssh_urls = ["git@git.example:org/repo.git", "ssh://git.example/repo.git"]
    other_urls = [
        "https://me@git.example:8443/a",
        "../a@b:c",
        "host:a@b:c",
        "git.example",
        "",
        None,
    ]
    repos = [
        repo(repo_id, origin_url=url)
        for repo_id, url in enumerate(ssh_urls + other_urls)
    ]
    actual = values(url_transport(spark, estate(repos=repos)), "is_ssh", "repo_id")
    assert actual == [True] * len(ssh_urls) + [False] * len(other_urls)


def test_strips_terminal_control_sequences_in_one_pass(spark, estate):
    expected = {
        "\x1b[0m main\x1b[1;32m\x1bOC\r": "main",
        "a\x1b\x1b[C[Cb": "a\x1b[Cb",
        None: "",
    }
    settings = [
        {"setting": "base_branch", "raw_value": raw_value} for raw_value in expected
    ]
    result_df = strip_control_text(spark, estate(runs=[run(settings=settings)]))
    assert values(result_df, "clean_value", "setting_no") == list(expected.values())


def test_jdbc_driver_injection_is_idempotent(spark):
    def inject_driver(pom: str) -> tuple:
        profiles_df = spark.createDataFrame([{"pom": pom}])
        return rows(inject_jdbc_driver(profiles_df), "pom_state", "pom")[0]

    prefix = "<plugin>other</plugin>\r\n<plugin>example.dbtools schema-release-plugin\n"
    state, pom = inject_driver(f"{prefix}</plugin> ")
    assert state == "injected"
    assert pom.startswith(f"{prefix}        <dependencies>\n          <dependency>\n")
    assert pom.endswith("</dependency>\n        </dependencies>\n        </plugin> ")
    assert inject_driver(pom) == ("present", pom)


@pytest.mark.parametrize("digest", [tree_checksums, tree_fingerprints])
def test_tree_digest_depends_on_paths_and_contents_but_not_order(spark, estate, digest):
    trees = [
        {"a": "1", "b": "2"},
        {"b": "2", "a": "1"},
        {"a": "2", "b": "1"},
        {"a": "1", "c": "2"},
    ]
    files = [
        repo_file(*file, i) for i, tree in enumerate(trees) for file in tree.items()
    ]
    digests = [row[1] for row in rows(digest(spark, estate(repo_files=files)))]
    assert digests[0] == digests[1] and len(set(digests)) == 3


def test_computes_coverage_and_score_for_failing_report(spark, estate):
    severities = ["BLOCKER"] * 3 + ["CRITICAL"] + ["MINOR"] * 4
    file = {
        "summaryMetrics": {"evaluated": 9},
        "violations": [{"severity": s} for s in severities],
    }
    data_dir = estate(rule_reports=[rule_report({"fileReport": [file, {}]})])
    assert values(rule_metrics(spark, data_dir), "coverage", "file_no") == [
        11.11,
        11.11,
        0.0,
    ]
    scores = values(rule_score(spark, data_dir), "score", "file_no")
    assert [round(score, 1) for score in scores] == [5.9, 5.9, 0.0]


def test_gate_message_rounds_scores_from_exact_double_value(spark, estate):
    scores = [0.05, 0.15, 0.25, 0.35, 99.95, -0.04, 1e15 + 0.25]
    reports = [
        rule_report({"globalSummary": {"score": s}}, n) for n, s in enumerate(scores)
    ]
    messages = values(
        gate_message(spark, estate(rule_reports=reports)), "message", "run_id"
    )
    assert messages == [
        f"SQL rules validation failed: status= score={s:.1f}" for s in scores
    ]


def test_log_attributes_are_unquoted(spark, estate):
    line = (
        r'[2025-03-04 09:15:02]  WARN   ▸ x    a="b \"c\"\\n\n\q" a=d\n loose e= f="g h'
    )
    result_df = log_attributes(spark, estate(log_lines=[log_line(1, line)]))
    assert rows(result_df, "attr_no", "attr_key", "attr_value") == [
        (1, "a", 'b "c"\\n\n\\q'),
        (2, "a", "d\\n"),
        (3, "e", ""),
        (4, "f", '"g'),
    ]


def test_renders_execution_log_for_failed_run(spark, failed_run):
    assert publish_execution_logs(spark, failed_run).first().document.split("\n") == [
        "  RUN  2025-03-04_09-15-02   ·   branch: main",
        "",
        "   ✔  1  preflight                  16ms",
        "   ✘  2  sync                       26s",
        "          └─ ERROR: BUILD FAILURE detected in Maven output",
        "",
        "   RESULT   ✘  FAILED        total 39s",
        "",
        "─────────────────────────────────────────────────────────────────",
        "  DETALLE DE EJECUCIÓN",
        "─────────────────────────────────────────────────────────────────",
        "",
        "┌─[ STEP 01 ]── PREFLIGHT ───────────────────────────── ✔ 16ms ─┐",
        "└─────────────────────────────────────────────────────────────────┘",
        "",
        "┌─[ STEP 02 ]── SYNC ─────────────────────────────────── ✘ 26s ─┐",
        "│  [REDACTED]",
        "│  BUILD FAILURE",
        "│  ERROR: BUILD FAILURE detected in Maven output",
        "└─────────────────────────────────────────────────────────────────┘",
        "",
        "",
    ]
