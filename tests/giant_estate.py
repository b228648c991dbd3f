"""Synthetic stress-test rows with very large strings and arrays, including worst-case inputs."""

from changewarden.plans.lint.full_ruleset import BUILT_IN_RULE_IDS
from changewarden.plans.repositories.layout import (
    MASTER_FOLDER,
    PROPERTIES_FILE,
    RULESET_FILE,
)
from tests.estates import (
    at,
    run_report,
    log_line,
    repo,
    repo_file,
    rule,
    rule_report,
    run,
    script,
    step,
)

LOG_RECORD_PREFIX = "[2025-03-04 09:15:02]  INFO   ▸ x    "


def generate_large_tables(size: int) -> dict[str, list[dict]]:
    """Generate tables whose strings and arrays each contain about ``size`` elements."""
    indices = range(size)
    scripts = {
        "N0001_TA_TABLES.sql": "".join(
            f"create table s.t{n} (id int references s.t{n - 1});\n"
            f"ALTER TABLE s.t{n} ADD PRIMARY KEY (id); GRANT ALL ON s.t{n} TO r{n};\n"
            for n in indices
        ),
        "N0001_TA_TABLES_RB.sql": "".join(f"DROP TABLE s.t{n};" for n in indices[1:]),
        "N0002_TA_WIDE.sql": f"CREATE TABLE w ({', '.join(f'c{n} text' for n in indices)});",
        "N0003_GRT_LIST.sql": f"GRANT x TO {', '.join(f'r{n}' for n in indices)}",
        "N0004_INS_ROWS.sql": "INSERT INTO t VALUES "
        + "('ñ', null), " * size
        + "('"
        + "x" * size,
        "N0005_GRT_OPEN.sql": "GRANT " * size + " " * size + "a" * size + "\n" * size,
        "N0006_DML_NOTES.sql": "-- a note\n" * size + "SELECT E'" + "\\'" * size + "';",
    }
    files = scripts | {
        PROPERTIES_FILE: "".join(
            f"k{n}=v\nurl=jdbc:postgresql://{n}\n" for n in indices
        ),
        RULESET_FILE: " ".join(f"a-token_{n:08d}" for n in indices),
        "pom.xml": "<plugin></plugin>" * size + "<plugin>" * size,
        f"{MASTER_FOLDER}/m.xml": f"<a>{''.join(f"<include file='{n}'/>" for n in indices)}</a>",
    }
    violations = [
        {"ruleId": f"R{n}", "severity": "MINOR", "message": f"m{n}"} for n in indices
    ]
    file_reports = [
        {"violations": violations},
        *[{"status": "FAIL", "violations": [{}]}] * size,
    ]
    trace = "".join(f"[INFO] line {n} made-up-token\n" for n in indices)
    error = (
        "[ERROR] " + " ".join(f"w{'abcdefghij'[n % 10]}" for n in indices) + "x" * size
    )
    report = {"status": "PASSED", "timestamp": "2025-01-01T00:00:00Z"}
    lines = [
        LOG_RECORD_PREFIX + " a=b" * size,
        LOG_RECORD_PREFIX + 'a="' + '\\"x' * size + '"',
        error,
    ]
    entry = {"run_id": 1, "entry_no": 1, "kind": "dir", "size_bytes": 0}
    return {
        "repos": [repo(origin_url="a://" * size)],
        "repo_files": [repo_file(*file) for file in files.items()],
        "runs": [
            *(run(n, secrets=["made-up-token"], upstream=" " * size) for n in (1, 2)),
            *(
                run(n, repo_id=2, started_at=at(days=60), secrets=[f"a-token_{n:08d}"])
                for n in range(3, size // 10)
            ),
        ],
        "rule_catalog": [*map(rule, BUILT_IN_RULE_IDS), rule("R1", r"\bGRANT\s+ALL\b")],
        "input_files": [script(*file) for file in scripts.items()],
        "rule_reports": [rule_report({"fileReport": file_reports}, n) for n in (1, 2)],
        "run_steps": [
            step(1, "sync", "FAILED", trace=trace + error + "\n" * size + "x")
        ],
        "log_lines": [log_line(line_no, line) for line_no, line in enumerate(lines)],
        "run_reports": [run_report(report | {"steps": [{"name": "a"}] * size})],
        "archive_entries": [entry | {"entry_name": "a/../" * size}],
    }
