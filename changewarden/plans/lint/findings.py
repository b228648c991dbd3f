"""Combine the violations of all script rules into a common schema."""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewarden.functions.arrays import present
from changewarden.functions.text import concat_text
from changewarden.operators.rows import union_all
from changewarden.plans.lint import table_rules
from changewarden.plans.lint.catalog import RULES_PER_PASS, CatalogRule
from changewarden.plans.lint.keyword_case import find_miscased_keywords
from changewarden.plans.lint.lexing import first_match_line, number_statements
from changewarden.plans.scripts.sql_text import statements

# The built-in rules and their severities.
BUILT_IN_RULES = {
    "audit_columns": "BLOCKER",
    "table_name": "BLOCKER",
    "tablespace": "BLOCKER",
    "primary_key": "CRITICAL",
    "keyword_case": "MINOR",
}

# Attached to every finding to show that it comes from text matching, not a SQL parser.
CHECK_METHOD = "text"


def _build_violation(
    rule_id: str, severity: str, message: Column | str, pattern: str
) -> Column:
    return F.struct(
        F.lit(rule_id).alias("rule_id"),
        F.lit(severity).alias("severity"),
        F.lit(message).alias("message"),
        first_match_line(pattern).alias("line_no"),
    )


def _table_violations() -> list[Column]:
    missing_columns = table_rules.missing_audit_columns()
    checks = {
        "audit_columns": (
            missing_columns != "",
            concat_text("lacks the audit columns ", missing_columns),
        ),
        "table_name": (
            table_rules.has_bad_prefix() | table_rules.has_long_name(),
            f"needs a standard prefix and at most {table_rules.MAX_NAME_LENGTH} characters",
        ),
        "tablespace": (table_rules.lacks_tablespace(), "is not placed in a tablespace"),
    }
    name = F.col("table_name")
    return [
        F.when(
            name.isNotNull() & is_violated,
            _build_violation(
                rule_id,
                BUILT_IN_RULES[rule_id],
                concat_text("Table ", name, " ", message),
                table_rules.CREATES_TABLE,
            ),
        )
        for rule_id, (is_violated, message) in checks.items()
    ]


def _with_rule_columns(
    df: DataFrame, rule_id: str, *message_parts: Column | str
) -> DataFrame:
    severity = BUILT_IN_RULES[rule_id]
    return df.withColumns(
        {
            "rule_id": F.lit(rule_id),
            "severity": F.lit(severity),
            "message": concat_text(*message_parts),
        }
    )


def find_violations(texts: DataFrame, catalog_rules: list[CatalogRule]) -> DataFrame:
    """Return all violations of the built-in rules and the given catalog rules."""
    catalog_checks = [
        F.when(
            rule.is_violated_by(F.col("statement")),
            _build_violation(rule.rule_id, rule.severity, rule.title, rule.pattern),
        )
        for rule in catalog_rules
    ]
    statement_rows = table_rules.with_table_name(
        number_statements(texts, statements("content"))
    )
    unkeyed = table_rules.find_unkeyed_tables(texts)
    miscased = find_miscased_keywords(texts)
    name, word = F.col("table_name"), F.col("word")
    return union_all(
        [
            *(
                statement_rows.select("text_id", "stmt_no", F.inline(present(*checks)))
                for checks in batched(
                    [*_table_violations(), *catalog_checks], RULES_PER_PASS
                )
            ),
            _with_rule_columns(
                unkeyed, "primary_key", "Table ", name, " gets no key by ALTER TABLE"
            ),
            _with_rule_columns(
                miscased,
                "keyword_case",
                "Reserved word ",
                word,
                " is not in upper case",
            ),
        ]
    ).drop("table_name", "word")
