"""Tests for the SQL lint rules, using scripts with known violations."""

import json
import re

import pytest
from pyspark.sql import functions as F

from changewarden.errors import UsageError
from changewarden.plans.lint.agreement import rule_engine_agreement
from changewarden.plans.lint.catalog import RULES_PER_PASS, catalog_rule_check
from changewarden.plans.lint.full_ruleset import NOT_CHECKED_MESSAGE, full_ruleset_check
from changewarden.plans.lint.reports import lint_pending_scripts
from changewarden.plans.rule_reports.gate import evaluate_reports
from changewarden.plans.rule_reports.metrics import reconcile_severities
from changewarden.sources.estate import Estate
from tests.comparing import STATEMENTS, query_duckdb, rows, read_output_table
from tests.estates import rule, rule_report, script

BAD_TABLE = """-- a table that breaks every rule
CREATE TABLE bad_table_name (
    id integer,
    Name varchar(100),
    DESCRIPTION text
);
"""

HEADER = "-- ticket 1\n"
CLEAN_CHANGE = """-- Adds orders.
-- Ticket: 42
CREATE TABLE shop.TAORDER (
    FI_ID BIGINT PRIMARY KEY,
    FN_AMOUNT NUMERIC(12, 2),
    FI_OWNER BIGINT NOT NULL REFERENCES people.TAUSER (FI_ID)
);
COMMENT ON COLUMN shop.TAORDER.FI_ID IS 'never COMMIT; nor DELETE FROM x';
COMMENT ON COLUMN shop.taorder.fn_amount IS E'it\\'s not DEFAULT NULL';
COMMENT ON COLUMN "TAORDER"."FI_OWNER" IS 'who';
CREATE INDEX IX_OWNER ON shop.TAORDER (FI_OWNER) TABLESPACE tbs;
/* GRANT ALL ON x TO PUBLIC; */
CREATE SEQUENCE shop.SE_ORDER MAXVALUE 999;
CREATE FUNCTION shop.FN_TOTAL(p_id BIGINT) RETURNS BIGINT SET search_path = shop AS $body$
DECLARE
    v_total BIGINT;
BEGIN
    SELECT count(FI_ID) INTO v_total FROM shop.TAORDER orders WHERE FI_ID = p_id;
    EXECUTE 'ANALYZE ' || quote_ident('TAORDER');
    RETURN v_total;
END;
$body$ LANGUAGE plpgsql;
"""


def routine(body: str, settings: str = "SET search_path = s") -> str:
    return f"{HEADER}CREATE PROCEDURE p() {settings} AS $$\n{body}\nEND; $$;\n"


# Maps each rule ID to a script that violates only that rule and the violation's line number.
VIOLATIONS_BY_RULE = {
    "HR101": (routine("BEGIN\nDELETE FROM tt /* WHERE */;"), 4),
    "HR102": (f"{HEADER}UPDATE tt SET note = 'WHERE';\n", 2),
    "HR201": (f"{HEADER}ALTER TABLE tt\nADD COLUMN FC_NOTE TEXT;\n", 3),
    "HR202": (f"{HEADER}SELECT\n   1;\n", 3),
    "HR203": (
        f"{HEADER}ALTER TABLE tt ADD FC_DAY DATE; COMMENT ON COLUMN tt.FC_DAY IS '';\n",
        2,
    ),
    "HR204": (f"{HEADER}DROP TYPE mine.a;\nDROP TYPE alien.b;\nDROP TYPE mine.c;\n", 3),
    "HR205": ("-- no reason given\nSELECT 'ticket 1';\n", 1),
    "HR206": (f"{HEADER}ALTER TABLE tt\nADD FOREIGN KEY (FI_A) REFERENCES uu;\n", 3),
    "HR207": (f"{HEADER}ALTER TABLE tt ADD CONSTRAINT FK_TT PRIMARY KEY (id);\n", 2),
    "HR208": (f"{HEADER}SELECT '{'x' * 120}';\n", 2),
    "HR209": (routine("BEGIN\nEXCEPTION WHEN OTHERS THEN NULL;"), 4),
    "HR210": (routine("DECLARE v_row RECORD; BEGIN SELECT 1 INTO v_row;"), 2),
    "HR211": (routine("BEGIN\ncommit;"), 4),
    "HR212": (f"{HEADER}SELECT 1 FROM tt\nWHERE tt.FI_ID = '7';\n", 3),
    "HR213": (f"{HEADER}SELECT 1 FROM s.tt AS t;\n", 2),
    "HR214": (routine("BEGIN EXECUTE 'ANALYZE ' || p_name;"), 3),
    "HR215": (f"{HEADER}CREATE SEQUENCE se NO MAXVALUE;\n", 2),
    "HR216": (f"{HEADER}SELECT 1;", 2),
    "HR217": (f'{HEADER}CREATE TABLE s."order" ();\n', 2),
    "HR218": (f"{HEADER}ALTER TABLE tt ALTER id SET DEFAULT NULL;\n", 2),
    "HR219": (
        f"{HEADER}ALTER TABLE tt ADD FN_FEE REAL; COMMENT ON COLUMN tt.FN_FEE IS '';\n",
        2,
    ),
    "HR220": (routine("BEGIN", settings=""), 2),
}


@pytest.fixture
def house_rules(spark, small_dir) -> list[dict]:
    return Estate(spark, small_dir).table("rule_catalog").toArrow().to_pylist()


def test_builtin_rules_report_violations_at_expected_positions(spark, estate, output):
    lint_pending_scripts(
        spark, estate(input_files=[script("bad.sql", BAD_TABLE)]), output
    )
    violations_df = read_output_table(spark, output, "lint_violations")
    assert rows(violations_df, "line_no", "col_no", "rule_id") == [
        *(
            (2, None, name)
            for name in ("audit_columns", "primary_key", "table_name", "tablespace")
        ),
        *(
            (*position, "keyword_case")
            for position in ((3, 8), (4, 5), (4, 10), (5, 17))
        ),
    ]
    assert set(rows(violations_df, "check_method")) == {("text",)}


def test_quality_gate_evaluates_lint_reports(spark, estate, output):
    scripts = [
        script("bad.sql", BAD_TABLE),
        script("ok.sql", "", 2),
        script("lost.sql", None, 3),
    ]
    data_dir = estate(input_files=scripts, rule_catalog=[rule("R1", "x{9}")])
    lint_pending_scripts(spark, data_dir, output)
    reports_df = read_output_table(spark, output, "lint_reports").withColumn(
        "received_at", F.current_timestamp()
    )

    decisions = rows(evaluate_reports(reports_df), "run_id", "outcome", "message")

    assert [outcome for _, outcome, _ in decisions] == [
        "rejected",
        "accepted",
        "rejected",
    ]
    assert decisions[0][2] == (
        "SQL rules validation failed: status=FAIL score=5.9 "
        "violations=[blocker:3, critical:1, info:0, major:0, minor:4] files=[bad.sql]"
    )
    assert reconcile_severities(reports_df).isEmpty()
    summary = json.loads(reports_df.first().body)["globalSummary"]
    assert summary["analyzerMetadata"] == {"checkMethod": "text"}


def test_large_run_produces_one_report_with_consistent_counts(spark, estate, output):
    scripts = [script(f"{n}.sql", "select 1;\n" * 1500) for n in range(30)]
    lint_pending_scripts(spark, estate(input_files=scripts), output)
    reports_df = read_output_table(spark, output, "lint_reports").withColumn(
        "received_at", F.current_timestamp()
    )
    [(outcome, message)] = rows(evaluate_reports(reports_df), "outcome", "message")
    assert outcome == "rejected" and "minor:45000" in message
    assert reconcile_severities(reports_df).isEmpty()


def test_applies_all_rules_when_catalog_needs_multiple_passes(spark, estate):
    catalog = [rule(f"R{n:03d}", f"<{n}>") for n in range(RULES_PER_PASS + 1)]
    scripts = [script("a.sql", f"<0>;<{RULES_PER_PASS}>")]
    data_dir = estate(input_files=scripts, rule_catalog=catalog)
    violations = rows(catalog_rule_check(spark, data_dir), "stmt_no", "rule_id")
    assert violations == [(1, "R000"), (2, f"R{RULES_PER_PASS}")]


def test_quotes_and_parentheses_cause_no_false_positives_or_negatives(
    spark, estate, house_rules
):
    # The password is a dummy test value.
    cases = {
        "COMMENT ON TABLE tt IS $$it's old$$; DELETE FROM tt; COMMENT ON TABLE uu IS 'x';": "HR101",
        "UPDATE tt SET aa = (SELECT max(bb) FROM uu WHERE uu.id = 1);": "HR102",
        "UPDATE tt SET aa = (SELECT max(bb) FROM uu) WHERE aa IN (1, 2);": "",
        "WITH old AS (SELECT 1 FROM uu WHERE aa) DELETE FROM tt;": "HR101",
        "WITH old AS (DELETE FROM tt RETURNING aa) SELECT 1 FROM old WHERE aa;": "HR101",
        "CREATE PROCEDURE pp() SET search_path = ss AS 'DELETE FROM tt' LANGUAGE sql;": "HR101",
        "DO 'BEGIN PERFORM ''DELETE FROM tt''; END';": "",
        "DO $a$ BEGIN PERFORM $b$'$b$; DELETE FROM tt; END $a$;": "HR101",
        "ALTER USER app PASSWORD $$made-up$$;": "HR110",
        "COMMENT ON TABLE tt IS $$never DELETE FROM tt; or COMMIT;$$;": "",
        "ALTER TABLE tt ADD COLUMN FI_ADDR inet;": "HR201 HR203",
        "ALTER TABLE tt ADD CHECK (FI_A IS NOT NULL), DROP COLUMN FI_B;": "",
    }
    scripts = [script("a.sql", f"{HEADER}{sql}\n", n) for n, sql in enumerate(cases)]
    result_df = full_ruleset_check(
        spark, estate(input_files=scripts, rule_catalog=house_rules)
    )
    assert rows(result_df, "run_id", "rule_id", "line_no") == [
        (n, rule_id, 2)
        for n, rule_ids in enumerate(cases.values())
        for rule_id in rule_ids.split()
    ]


def test_invalid_patterns_raise_error_listing_rule_ids(spark, estate):
    catalog = [
        rule("FINE", "a"),
        rule("OPEN", "(a"),
        rule("EXCUSE", "a", unless_regex="*"),
        rule("OFF", "[", is_enabled=False),
    ]
    with pytest.raises(UsageError, match=": EXCUSE, OPEN$"):
        catalog_rule_check(spark, estate(rule_catalog=catalog))


def test_each_house_rule_flags_only_its_expected_violation(spark, estate, house_rules):
    scripts = [
        script(f"{rule_id}.sql", content, run_id)
        for run_id, (rule_id, (content, _)) in enumerate(VIOLATIONS_BY_RULE.items())
    ]
    clean_script = script("clean.sql", CLEAN_CHANGE, run_id=99)
    data_dir = estate(input_files=[*scripts, clean_script], rule_catalog=house_rules)
    result_df = full_ruleset_check(spark, data_dir)
    assert rows(result_df, "rel_path", "rule_id", "line_no") == [
        (f"{rule_id}.sql", rule_id, line_no)
        for rule_id, (_, line_no) in VIOLATIONS_BY_RULE.items()
    ]


def test_identical_scripts_are_linted_in_context_of_their_run(spark, estate):
    ddl = "ALTER TABLE tt ADD FC_NOTE TEXT;"
    comment_script = script("b.sql", "COMMENT ON COLUMN tt.fc_note IS '';", run_id=1)
    scripts = [
        script("a.sql", ddl, run_id=1),
        comment_script,
        script("a.sql", ddl, run_id=2),
    ]
    result_df = full_ruleset_check(
        spark, estate(input_files=scripts, rule_catalog=[rule("HR201")])
    )
    assert rows(result_df, "run_id", "rule_id") == [(2, "HR201")]


def test_catalog_pattern_overrides_builtin_check(spark, estate):
    scripts = [
        script("a.sql", "ALTER TABLE tt ADD FC_NOTE TEXT;\nCOMMIT;\nSAVEPOINT s;")
    ]
    catalog = [rule("HR201", "SAVEPOINT"), rule("HR211", "SAVEPOINT")]
    result_df = full_ruleset_check(
        spark, estate(input_files=scripts, rule_catalog=catalog)
    )
    assert rows(result_df, "rule_id", "line_no") == [("HR201", 3), ("HR211", 3)]


def find_violating_lines(house_rule: dict, content: str) -> set[int]:
    """Apply a regex rule to each statement, ignoring comments and string literal contents."""

    def mask_match(match: re.Match) -> str:
        return re.sub(r"[^'\n]", "_", match[0]) if match[0][0] == "'" else " "

    violating_lines, line_no = set(), 1
    for statement in re.sub(r"--.*|'[^']*'", mask_match, content).split(";"):
        violation_match, exemption_match = (
            house_rule[field]
            and re.search(house_rule[field], statement, re.I | re.S | re.A)
            for field in ("find_regex", "unless_regex")
        )
        if violation_match and not exemption_match:
            violating_lines.add(
                line_no + statement.count("\n", 0, violation_match.start())
            )
        line_no += statement.count("\n")
    return violating_lines


def test_regex_rules_match_python_reference_implementation(
    spark, medium_dir, house_rules
):
    regex_rules = [
        entry for entry in house_rules if entry["is_enabled"] and entry["find_regex"]
    ]
    expected = [
        (row["run_id"], row["rel_path"], regex_rule["rule_id"], line_no)
        for row in query_duckdb(medium_dir, STATEMENTS["pending_scripts"]).to_pylist()
        for regex_rule in regex_rules
        for line_no in find_violating_lines(regex_rule, row["content"] or "")
    ]
    result_df = full_ruleset_check(spark, medium_dir).filter(
        F.col("rule_id").startswith("HR1")
    )
    assert expected and rows(
        result_df, "run_id", "rel_path", "rule_id", "line_no"
    ) == sorted(expected)


def test_agreement_counts_each_file_in_valid_report_once(spark, estate):
    def make_file_report(name: str | None, *rule_ids: str | None) -> dict:
        return {
            "fileName": name,
            "violations": [{"ruleId": rule_id} for rule_id in rule_ids],
        }

    paths = ["x/both.sql", "y/both.sql", "ours.sql", "also_ours.sql", "unlisted.sql"]
    file_reports = [
        *(
            make_file_report("both.sql", "R1", "R1"),
            make_file_report("theirs.sql", "R1", "R2", "OFF", "UNKNOWN"),
        ),
        *(
            make_file_report("ours.sql"),
            make_file_report("also_ours.sql", None),
            make_file_report(None, "R1"),
            None,
        ),
    ]
    data_dir = estate(
        input_files=[
            script(path, "bad;\nbad", run_id) for path in paths for run_id in (1, 2)
        ],
        rule_reports=[rule_report({"fileReport": file_reports})] * 2
        + [rule_report(None, run_id=2)],
        rule_catalog=[
            rule("R1", "bad"),
            rule("R2"),
            rule("R3"),
            rule("OFF", is_enabled=False),
        ],
    )
    assert rows(rule_engine_agreement(spark, data_dir).drop("title")) == [
        ("R1", 1, 2, 1),
        ("R2", 0, 0, 1),
        ("R3", 0, 0, 0),
    ]


def test_violation_excerpts_do_not_leak_passwords(spark, estate, house_rules):
    # The password is a dummy test value.
    content = f"CREATE USER app PASSWORD 'made-up-{'x' * 120}'"
    data_dir = estate(input_files=[script("a.sql", content)], rule_catalog=house_rules)
    violations = rows(full_ruleset_check(spark, data_dir), "rule_id", "excerpt")
    assert [rule_id for rule_id, _ in violations] == [
        "HR110",
        "HR205",
        "HR208",
        "HR216",
    ]
    assert "made-up" not in str(violations)


def test_unsupported_rule_is_reported_as_not_checked(spark, estate):
    result_df = full_ruleset_check(spark, estate(rule_catalog=[rule("NEW1")]))
    assert rows(result_df, "run_id", "rule_id", "excerpt") == [
        (None, "NEW1", NOT_CHECKED_MESSAGE)
    ]
