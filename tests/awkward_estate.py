"""Generate a random estate dataset from edge-case values that the table schemas allow.

All data is synthetic, including the secrets and the deliberately malformed text.
"""

import hashlib
import json
from datetime import timedelta
from random import Random

from changewarden.plans.branches.distances import BRANCHES
from changewarden.plans.repositories.layout import (
    DATABASE_FOLDER,
    INPUT_FOLDER,
    MASTER_FOLDER,
    PROPERTIES_FILE,
    RULESET_FILE,
)
from changewarden.plans.runs.statuses import STEP_ORDER
from tests import estates
from tests.estates import at

NUM_REPOS = 60
NUM_RUNS = 400

BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"
NEXT_LINE = "\x85"
EM_SPACE = "\N{EM SPACE}"
WIDE = "\N{MATHEMATICAL BOLD SMALL X}"

SECRETS = [
    *"tk_0123456789 tk_0123456789_admin 0123456789 pg ACT aa a.b*c$1(x)\\d señaño".split(),
    *(
        "!@#$%^&*",
        "пароль",
        "two words here",
        " padded_secret ",
        "-edge_secret-",
        "\\" * 8,
    ),
]
URLS = [
    *"https://h.example/a.git git@h.example:a.git ssh://git@h.example:22/a ://@ a:b@c:d".split(),
    *"https://u:p@h.example/a@b http://h.example/a@b /srv/a@b:c ./a@b:c file:///a @: a@b".split(),
    *(
        f"{NBSP}git@h.example:a.git\n",
        "SSH://h.example",
        "git@h.example:a://b@c",
        "",
        " ",
        None,
    ),
]
SCRIPT_NAMES = [
    *"N0001_TA_A.sql N0001_TA_A_RB.sql n0001_ta_a_rb.SQL N0001_IX_B.sql N0001_DDL_C.Sql".split(),
    *"U0002_FN_AÑO.sql u0002_fn_año_RB.sql N0003_INS_RB.sql N0003_INS_RB_RB.sql .sql".split(),
    *"_N0004_TA_X.sql N12_TA_X.sql a.sql.txt a.SQL x.ſql N0005_TA_.sql".split(),
    f"N0006_TA_A{NEXT_LINE}B.sql",
]
SQL_PIECES = [
    *(
        "CREATE TABLE s.TA_A (id INT REFERENCES s.ta_b)",
        'create table if not exists "S"."ta_b" (',
    ),
    *(
        "CREATE\nTABLE s.ta_c (x int references s.ta_a, y int REFERENCES s.ta_c)",
        "CREATE TABLE .",
    ),
    *(
        "CREATE --x\n TABLE a_very_long_table_name",
        "éCREATE TABLE TT_D",
        "xCREATE TABLE TT_E",
    ),
    *(
        "ALTER TABLE ONLY s.ta_a ADD PRIMARY KEY (id)",
        "alter table s.TA_B add primary\nkeyñ",
    ),
    *(
        "ALTER TABLE s.ta_b ADD FOREIGN KEY (x) REFERENCES s.ta_c",
        ") TABLESPACE tbs",
        "TABLESPACE",
    ),
    *(
        "fc_usuario_actualiza, FD_FECHA_CREACION",
        "FD_FECHA_ACTUALIZACION",
        "FD_FECHA_CREACION_2",
    ),
    *(
        "GRANT ALL ON t TO app, Public ,\nApp",
        "regrant x to a to PG_MONITOR,pg_monitor",
        "GRANT",
    ),
    *(
        'GRANT x TO "quoted"',
        "GRANTé TO reader",
        'CREATE ROLE "app"',
        "create user READER",
    ),
    *(
        "CREATE SCHEMA IF NOT EXISTS Sc",
        'create schema "pay-v2"',
        "CREATE SCHEMA AUTHORIZATION x",
    ),
    *(
        "CREATE UNIQUE INDEX ix ON t",
        "DROP INDEX IF EXISTS s.IX",
        "DROP TABLE ta_a CASCADE",
    ),
    *(
        "DELETE FROM t",
        "where",
        "SELECT *",
        "Name",
        "xName",
        "naMe1",
        "ſelect",
        "constraint",
        WIDE,
    ),
    *(
        "-- a; select 'b",
        "'a;--select'",
        "'",
        '"',
        "-",
        BOM,
        ";",
        ";",
        ";",
        ";",
        ";\r\n",
        "\t",
    ),
]
PROPERTY_LINES = [
    *["url=jdbc:postgresql://h/db"] * 4,
    *(
        "url = JDBC:ORACLE:thin",
        f"{NBSP}url\t={EM_SPACE}a.snowflakecomputing.com",
        "URL=x",
        "url=",
    ),
    *(
        "driver=org.postgresql.Driver",
        "driver = oracle.Driver",
        "driver=a=b",
        f"{BOM}url=y",
    ),
    *(
        "username=made-up-admin-password 100%s",
        "password=secret\r",
        "# url=x",
        " !a=b",
        "=stray",
    ),
    *("a:b", "", "\r", "key=a\\"),
]
PLUGIN = "<plugin>example.dbtools schema-release-plugin"
POM_PIECES = [
    *(
        f"{PLUGIN}</plugin>",
        f"{PLUGIN}<dependencies></dependencies></dependencies></plugin>",
    ),
    *(
        PLUGIN,
        "<plugin>",
        "</plugin>",
        "<dependencies></plugin>",
        "org.postgresql",
        WIDE,
        "\r\n",
    ),
]
CHANGELOGS = [
    f"{DATABASE_FOLDER}{name}" for name in ("a.xml", "b.XML", "c&d.xml", "e.txt")
]
TRACE_PIECES = [
    *(
        "BUILD FAILURE",
        "build failure",
        f"{NBSP}HEAD is now at 1a\r",
        "HEAD is now at ",
        WIDE,
    ),
    *('[ERROR] no "x" at 12', "aaaaa", "\n", "\n", "\r\n", '"\\', *SECRETS),
]
LOG_PIECES = [
    *(
        "step.start    step=sync",
        "step.start    step=a\tb",
        "step.start     step=x",
        "step.start",
    ),
    *(
        ' a="b \\" \\\\n \\n\\t\\r\\q"',
        ' a="open',
        " a=",
        ' b=""',
        " c=x\\ny",
        'd="e"f',
        " é=1",
    ),
    *("    ", "    ", " loose", f' a="{NEXT_LINE}\\{NEXT_LINE}"'),
]
LOG_HEADS = [
    *(
        f"[2025-03-09 02:30:0{i}]  {level}  ▸ "
        for i, level in enumerate(["INFO ", "WARN "] * 2)
    ),
    *(
        "[2025-03-04 23:59:59]  ERROR  ▸ ",
        "[2024-02-29 00:00:00]  DEBUG  ▸ ",
        "[WARNING]",
        "",
    ),
    *(
        "[2025-02-30 09:15:02]  INFO   ▸ ",
        "[2025-03-04 09:15:02]  INFO  ▸ ",
        '[ERROR] "1" 23 ',
    ),
]


class _RandomDataGenerator(Random):
    def pick(self, *options):
        return self.choice(options)

    def some(self, options, max_count: int) -> list:
        return self.choices(options, k=self.randint(0, max_count))

    def text(self, pieces, max_count: int, separators=("",)) -> str | None:
        joined = "".join(
            piece + self.choice(separators) for piece in self.some(pieces, max_count)
        )
        return self.or_null(joined)

    def or_null(self, value, null_probability: float = 0.04):
        return None if self.random() < null_probability else value

    def kind(self) -> str:
        return self.choices(["file", "dir", "symlink"], [30, 1, 1])[0]

    def shuffled_with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def document(self, **fields) -> dict:
        """Build a JSON object with fields that are randomly missing, null or of the wrong type."""
        mutated = {name: self.or_null(value) for name, value in fields.items()}
        if self.random() < 0.02:
            mutated[self.choice(list(fields))] = self.pick(
                "", "7", 7, 7.5, True, [], {}
            )
        return {name: value for name, value in mutated.items() if self.random() > 0.04}

    def body(self, document: dict) -> str | None:
        text = json.dumps(
            document, indent=self.pick(None, 2), ensure_ascii=self.pick(True, False)
        )
        invalid = self.pick(
            None, "", "null", text[:-1], f"[{text}]", f"{text} x", text * 2, "{}"
        )
        return invalid if self.random() < 0.1 else f" {text}\n"


def _generate_scripts(
    dice: _RandomDataGenerator, folders: list[str], max_count: int
) -> dict[str, str | None]:
    paths = (dice.choice(folders) + name for name in dice.some(SCRIPT_NAMES, max_count))
    return {path: dice.text(SQL_PIECES, 14, (" ", "\n")) for path in paths}


def _generate_changelog(dice: _RandomDataGenerator) -> str | None:
    def generate_include() -> str:
        path = dice.choice(CHANGELOGS).replace("&", "&amp;")
        variant = dice.pick(
            path, path.replace("/", "\\"), f"/./x//../{path}", f"../{path}", "."
        )
        return f'<include file="{variant}"/>'

    elements = [
        *(generate_include() for _ in range(6)),
        *(
            f'<changeSet><tagDatabase tag="{tag}"/><sqlFile path="{tag}"/></changeSet>'
            for tag in ("", " v1 ", "r&amp;d")
        ),
        *(
            "<include/>",
            f"<!-- {generate_include()} -->",
            f"<changeSet>{generate_include()}</changeSet>",
        ),
        *('<tagDatabase tag="loose"/>', '<x:include xmlns:x="urn:x" file="gone.xml"/>'),
    ]
    text = f'<?xml version="1.0"?><log xmlns="urn:a">{"".join(dice.some(elements, 6))}</log>'
    return dice.pick(
        *[text] * 9, BOM + text, text[:-3], text.replace("</log>", "</Log>"), "", None
    )


def _generate_repo_files(dice: _RandomDataGenerator, repo_id: int) -> list[dict]:
    master_paths = [
        f"{MASTER_FOLDER}/{n}" for n in dice.some(["m.xml", "Z.XML", "old/a.xml"], 4)
    ]
    files = {
        PROPERTIES_FILE: dice.text(PROPERTY_LINES, 8, ("\n", "\n", "\r\n", "")),
        "pom.xml": dice.text(POM_PIECES, 5),
        RULESET_FILE: "ruleset: house",
        dice.pick(MASTER_FOLDER, "other.PROPERTIES"): dice.text(
            PROPERTY_LINES, 8, "\n"
        ),
        "notes.txt": dice.text(SECRETS, 6, (" ", "", "é", "\n")),
        **{path: _generate_changelog(dice) for path in master_paths + CHANGELOGS},
        **_generate_scripts(dice, ["", "a/", "a-old/", "z/", INPUT_FOLDER], 16),
    }
    checksums = (None, "stale", f" {hashlib.sha256().hexdigest()}\n")
    return [
        estates.repo_file(
            path, text, repo_id, kind=dice.kind(), cached_sha256=dice.choice(checksums)
        )
        for path, text in files.items()
        if dice.random() > 0.04
    ]


def _commits(dice: _RandomDataGenerator, repo_id: int) -> list[dict]:
    refs = [prefix + name for name in (*BRANCHES, "Main") for prefix in ("", "origin/")]
    return [
        estates.commit(
            commit_id,
            dice.or_null(commit_id - dice.randint(1, 3)),
            dice.or_null(commit_id - dice.randint(-1, 8), 0.7),
            refs=dice.or_null(dice.some([*refs, None], 2), 0.6),
            repo_id=repo_id,
        )
        for commit_id in range(repo_id * 20, repo_id * 20 + 20)
    ]


def _generate_run(dice: _RandomDataGenerator, run_id: int) -> dict:
    repo_id = dice.pick(1, *dice.sample(range(NUM_REPOS + 2), 2))
    raw_values = [
        *URLS,
        "\x1b[1;32mmain\x1bOA\x7f",
        "\x1b\x1b[0m[0m",
        f"a\x1b{WIDE}b\x1b",
        "\x00\t",
    ]
    settings = [
        {"setting": setting, "layer": layer, "raw_value": dice.choice(raw_values)}
        for setting in ("repo_url", "base_branch", "image", "token", "log_level", None)
        for layer in ("flag", "env", "prompt")
    ]
    resources = [
        {
            "resource": resource,
            "error": dice.pick(None, None, "", f"{resource} is busy"),
        }
        for resource in ("temp_dir", "workspace", "network", "container", None)
    ]
    started_at = at(
        days=dice.pick(0, 5, 45), hours=dice.randint(0, 23), microseconds=999_999
    )
    duration_ms = dice.pick(
        -1.5, 0, 0.999, 999.999, 1000, 59_999, 60_000, 72_000, 7_200_000
    )
    return estates.run(
        run_id,
        repo_id=repo_id,
        developer=dice.pick("dev_a", "dev_a", "", None),
        started_at=started_at,
        ended_at=dice.or_null(started_at + timedelta(milliseconds=duration_ms)),
        head_commit_id=dice.or_null(repo_id * 20 + dice.randint(0, 21)),
        upstream=dice.pick(
            None, None, None, "", "origin/", " origin/feature/x\n", f"qa{NBSP}"
        ),
        settings=dice.or_null(dice.some([*settings, None], 12)),
        keep_workspace=dice.pick(True, False),
        alias_host=dice.pick(None, "", "scratch-db"),
        db_password=dice.pick("made-up-admin-password", "sql", "postgres", "100%d"),
        deploy_password=dice.pick("admin-password", "señaño", "scratchdb"),
        secrets=dice.or_null(dice.some([*SECRETS, "", None], 4)),
        teardown=dice.or_null(dice.some([*resources, None], 4)),
    )


def _generate_input_files(dice: _RandomDataGenerator, run_id: int) -> list[dict]:
    files = dice.pick(
        {"N0001_TA_A.sql": ""}, *[_generate_scripts(dice, ["", "", "undo/"], 7)] * 3
    )
    return [
        estates.script(path, text, run_id, kind=dice.kind())
        for path, text in files.items()
    ]


def _numbers(dice: _RandomDataGenerator, count: int) -> list[int]:
    """Return sorted unique integers, sometimes sparse enough to span multiple blocks."""
    return sorted(dice.sample(range(-2, dice.pick(count + 2, 30_000)), count))


def _steps(dice: _RandomDataGenerator, run_id: int) -> list[dict]:
    edge_case_names = dice.some(
        [*STEP_ORDER, "Cleanup", f"{WIDE}é", "long-" * 14, ""], 8
    )
    names = dice.pick(STEP_ORDER[1:], ["sync", "rollback"], edge_case_names)
    return [
        estates.step(
            step_no,
            name,
            dice.choices(
                ["PASSED", None, "FAILED", "SKIPPED", "passed"], [50, 5, 2, 1, 1]
            )[0],
            run_id=run_id,
            exit_code=dice.pick(0, 0, 0, -9, None),
            cancelled=dice.random() < 0.1,
            duration_ms=dice.pick(0, 0, 999, 1000, 60_000, 61_000),
            error=dice.text(TRACE_PIECES, 2),
            trace=dice.text(TRACE_PIECES, 5),
        )
        for step_no, name in zip(_numbers(dice, len(names)), names)
    ]


def _generate_events(dice: _RandomDataGenerator, run_id: int) -> list[dict]:
    start = at(minutes=30 * dice.randint(0, 400))
    events = [
        estates.event(
            name,
            dice.pick(True, False),
            start
            + timedelta(
                minutes=dice.pick(0, 0, 30, 61), microseconds=dice.pick(0, 0, 1)
            ),
            run_id=run_id,
            failed=dice.random() < 0.3,
        )
        for name in dice.some(["clone", "sync", "cleanup"], 8)
    ]
    delays = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(3),
    ]
    return [
        event | {"arrived_at": event["event_at"] + delay}
        for event in events
        for delay in dice.sample(delays, dice.pick(1, 1, 2))
    ]


def _generate_log_lines(dice: _RandomDataGenerator, run_id: int) -> list[dict]:
    def generate_line() -> str | None:
        return dice.or_null(dice.choice(LOG_HEADS) + "".join(dice.some(LOG_PIECES, 5)))

    return [
        estates.log_line(
            line_no, generate_line(), run_id=run_id, repo_id=dice.pick(1, 2)
        )
        for line_no in _numbers(dice, dice.randint(0, 14))
    ]


def _generate_rule_report(dice: _RandomDataGenerator, run_id: int) -> dict:
    severities = [
        "BLOCKER",
        "critical",
        "Major",
        "MINOR",
        "info",
        " minor",
        "notice",
        "",
    ]
    statuses = ["PASS", "PASS", "INFO", "FAIL", "FAIL", "ERROR", "pass", ""]

    def generate_summary(**extra_fields) -> dict:
        severity_counts = {
            name.lower(): dice.randint(0, 2) for name in dice.some(severities, 3)
        }
        metrics = dice.document(
            evaluated=dice.pick(-1, 0, 1, 9, 32, 160),
            violationsBySeverity=dice.document(Minor=1, **severity_counts),
        )
        score = dice.pick(100, 5.9, 0.15, 0.25, 0.05, -0.04, 1234567.85)
        status = dice.choice(statuses)
        return dice.document(
            status=status, score=score, summaryMetrics=metrics, **extra_fields
        )

    def generate_violation() -> dict:
        return dice.document(
            ruleId=f"R{dice.randint(1, 8)}",
            severity=dice.choice(severities),
            message=dice.pick("", "año", 'a","b'),
            line=dice.randint(0, 9),
            column=dice.randint(0, 9),
        )

    def generate_list(factory, max_count: int) -> list:
        return [dice.or_null(factory()) for _ in range(dice.randint(0, max_count))]

    def generate_file_report() -> dict:
        return generate_summary(
            fileName=dice.pick("a.sql", "b.sql"),
            violations=generate_list(generate_violation, 3),
        )

    start_time = dice.pick(
        "09/03/2025 02:30:00", "30/02/2025 01:00:00", "9/3/2025 01:00:00", ""
    )
    document = dice.document(
        globalSummary=generate_summary(
            analyzerMetadata=dice.document(executionStartTimestamp=start_time)
        ),
        fileReport=generate_list(generate_file_report, dice.pick(3, 3, 3, 20)),
    )
    return estates.rule_report(dice.body(document), run_id)


def _generate_run_reports(dice: _RandomDataGenerator, report_id: int) -> list[dict]:
    timestamps = [f"2025-03-0{day}T02:30:00Z" for day in (7, 8, 9)] * 4
    invalid_timestamps = [
        "2025-02-30T09:15:02Z",
        "2025-01-31 09:15:02",
        "2025-01-31T09:15:02Z\n",
    ]

    def generate_document() -> dict:
        step = dice.document(
            name="sync", status="x", duration_ms=3, error="", trace="a\nñ"
        )
        return dice.document(
            status=dice.pick(
                *["PASSED", "FAILED"] * 3, "ABORTED", "USAGE_ERROR", "passed"
            ),
            timestamp=dice.choice(timestamps + invalid_timestamps),
            repo_url=dice.choice(URLS),
            base_branch=dice.pick("main", "", "Main"),
            total_duration_ms=dice.randint(0, 2**40),
            steps=dice.some([step, step, None], 3),
        )

    return [
        estates.run_report(
            dice.body(generate_document()),
            report_id,
            repo_id=dice.randint(1, 9),
            received_at=at(hours=hour),
        )
        for hour in dice.sample(range(100), dice.randint(1, 3))
    ]


def _generate_archive_entries(dice: _RandomDataGenerator, run_id: int) -> list[dict]:
    segments = [
        *"a a pom.xml .. .. . ... ..a out outer srv .git .GIT a\\.. a.".split(),
        "",
        "\n",
    ]
    prefixes = ["", "", "", "../../../srv/out/"]
    return [
        {
            "run_id": run_id,
            "entry_no": entry_no,
            "entry_name": dice.choice(prefixes) + "/".join(dice.some(segments, 4)),
            "kind": dice.pick("file", "file", "dir", "symlink", "fifo"),
            "size_bytes": dice.randint(0, 99),
        }
        for entry_no in range(1, dice.randint(1, 10))
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables, with orphaned foreign keys and a third of the runs in repository 1."""
    dice = _RandomDataGenerator(seed)

    def generate_rows(num_ids: int, factory) -> list[dict]:
        return [
            row
            for entity_id in range(1, num_ids + 1)
            for row in factory(dice, entity_id)
        ]

    repos = [
        estates.repo(
            repo_id,
            team=dice.pick("core", "", "(all)", None),
            origin_url=dice.choice(URLS),
            base_branch=dice.pick("main", "", None),
        )
        for repo_id in range(NUM_REPOS)
    ]
    events = dice.shuffled_with_copies(generate_rows(NUM_RUNS + 5, _generate_events))
    return {
        "repos": repos,
        "repo_files": generate_rows(NUM_REPOS, _generate_repo_files),
        "git_commits": generate_rows(NUM_REPOS, _commits),
        "rule_catalog": [
            estates.rule(
                "R1",
                r"\bDELETE\s+FROM\b",
                unless_regex=r"\bWHERE\b",
                severity="Blocker",
            ),
            estates.rule("R2", r"\bCASCADE$"),
            estates.rule("R3", r"^\s*select.[*[]", severity="INFO"),
            estates.rule("R4", r"\bkey\b|\Bname", severity="notice"),
            estates.rule("R5", "GRANT", is_enabled=False),
            estates.rule("R6"),
        ],
        "runs": [_generate_run(dice, run_id) for run_id in range(NUM_RUNS)],
        "input_files": generate_rows(NUM_RUNS + 5, _generate_input_files),
        "rule_reports": dice.shuffled_with_copies(
            [_generate_rule_report(dice, run_id) for run_id in range(9, NUM_RUNS + 5)]
        ),
        "run_steps": dice.shuffled_with_copies(generate_rows(NUM_RUNS + 5, _steps)),
        "step_events": sorted(events, key=lambda row: row["arrived_at"]),
        "log_lines": dice.shuffled_with_copies(
            generate_rows(NUM_RUNS + 5, _generate_log_lines)
        ),
        "run_reports": dice.shuffled_with_copies(
            generate_rows(200, _generate_run_reports)
        ),
        "archive_entries": generate_rows(NUM_RUNS + 5, _generate_archive_entries),
    }
