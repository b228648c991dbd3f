"""Check the code of pending scripts against every enabled catalog rule.

This is not a SQL parser. Comments and literals are masked so that they can neither trigger nor
suppress a violation. A single pass over the deduplicated texts then records every relevant match.
Most matches are violations in themselves; the rest feed checks implemented as filters and joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import present
from changewarden.functions.patterns import extract
from changewarden.functions.text import trim
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import with_pushdown_barrier, union_all
from changewarden.plans.lint import house_columns, house_objects
from changewarden.plans.lint.catalog import (
    CatalogRule,
    collect_enabled_rules,
    check_in_passes,
)
from changewarden.plans.lint.house_patterns import CODE_PATTERNS, LAYOUT_PATTERNS
from changewarden.plans.lint.lexing import (
    mask_comments_and_literals,
    find_pattern_matches,
    first_match_line,
    split_nested_scopes,
    number_statements,
)
from changewarden.plans.lint.texts import (
    deduplicate_texts,
    join_findings_to_scripts,
    submissions,
)
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize

# Rules with a built-in implementation, which can be checked without a catalog pattern.
BUILT_IN_RULE_IDS = {f"HR{number}" for number in range(201, 221)}
NOT_CHECKED_MESSAGE = "not checked: the catalog gives no pattern"


def _locate_catalog_violations(code: DataFrame, rules: list[CatalogRule]) -> DataFrame:
    """Locate catalog rule violations; an exemption applies only in its own parenthesized scope."""
    statement = F.col("statement")
    statement_rows = number_statements(code, F.split("code", ";"))
    statement_rows = with_pushdown_barrier(
        statement_rows, "scopes", split_nested_scopes(statement)
    )

    def locate_violation(rule: CatalogRule) -> Column:
        is_violated = rule.is_violated_by(statement)
        if rule.unless_regex is not None:
            is_violated |= F.exists("scopes", rule.is_violated_by)
        excerpt = extract(statement, rf"(?:{rule.pattern})[^\n]*", 0)
        return F.when(
            is_violated,
            F.struct(F.lit(rule.rule_id), first_match_line(rule.pattern), excerpt),
        )

    def check_batch(batch: Sequence[CatalogRule]) -> DataFrame:
        schema = "array<struct<label: string, line_no: int, excerpt: string>>"
        return statement_rows.select(
            "text_id", F.inline(present(*map(locate_violation, batch)).cast(schema))
        )

    return check_in_passes(
        [rule for rule in rules if rule.find_regex is not None], check_batch
    )


def _locate_violations_and_constructs(
    texts: DataFrame, rules: list[CatalogRule]
) -> DataFrame:
    """Locate pattern violations, labelled by rule ID, and the SQL constructs other checks use."""
    code = texts.select("text_id", mask_comments_and_literals("content").alias("code"))
    constructs = house_objects.CONSTRUCTS | house_columns.CONSTRUCTS
    built_in_matches = [
        find_pattern_matches(code, "code", CODE_PATTERNS | constructs),
        house_columns.find_table_elements(code),
        # Unmasked lines may contain passwords, so layout findings omit the excerpt.
        find_pattern_matches(texts, "content", LAYOUT_PATTERNS).drop("excerpt"),
    ]
    overridden_ids = [rule.rule_id for rule in rules if rule.find_regex is not None]
    active_matches = union_all(built_in_matches).filter(
        ~F.col("label").isin(overridden_ids)
    )
    return union_all([_locate_catalog_violations(code, rules), active_matches])


def _aggregate_by_line(findings: DataFrame, *key_columns: str) -> DataFrame:
    return (
        findings.groupBy(*key_columns, F.col("label").alias("rule_id"), "line_no")
        .agg(F.count("*").alias("violation_count"), F.min("excerpt").alias("excerpt"))
        .withColumn("excerpt", trim(F.regexp_replace("excerpt", r"\s+", " ")))
    )


def check_all_rules(input_files: DataFrame, rule_catalog: DataFrame) -> DataFrame:
    """Return one row per script, rule and line with violations, including one sample excerpt.

    A catalog pattern overrides a rule's built-in implementation. A rule with neither produces a
    single row with no script, reporting that it was not checked.
    """
    rules = collect_enabled_rules(rule_catalog)
    ids_without_pattern = sorted(
        rule.rule_id for rule in rules if rule.find_regex is None
    )
    unchecked_rules = rule_catalog.filter(
        F.col("rule_id").isin(sorted(set(ids_without_pattern) - BUILT_IN_RULE_IDS))
    ).select("rule_id", F.lit(NOT_CHECKED_MESSAGE).alias("excerpt"))

    scripts = materialize(submissions(input_files).dropna())
    match_rows = materialize(
        _locate_violations_and_constructs(deduplicate_texts(input_files), rules)
    )
    text_checks = [
        house_columns.find_column_definition_violations(match_rows),
        house_objects.find_routines_without_search_path(match_rows),
        house_objects.find_unused_variables(match_rows),
    ]
    run_checks = [
        house_columns.find_missing_comments_and_indexes(match_rows, scripts),
        house_objects.find_cross_schema_objects(match_rows, scripts),
    ]
    is_built_in = F.col("label").isin(ids_without_pattern)
    pattern_findings = match_rows.filter(
        F.col("label").isin([rule.rule_id for rule in rules])
    )
    text_findings = union_all(
        [pattern_findings, union_all(text_checks).filter(is_built_in)]
    )
    findings = [
        join_findings_to_scripts(_aggregate_by_line(text_findings, "text_id"), scripts),
        _aggregate_by_line(
            union_all(run_checks).filter(is_built_in), "run_id", "rel_path"
        ),
        unchecked_rules,
    ]
    rule_metadata = rule_catalog.select("rule_id", "severity", "title")
    enriched_findings = lookup_join(union_all(findings), rule_metadata, "rule_id")
    return enriched_findings.select(*findings[0].columns, "severity", "title")


def full_ruleset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pending scripts, including routine bodies, against every enabled house rule."""
    catalog = Estate(spark, data_dir)
    return check_all_rules(catalog.table("input_files"), catalog.table("rule_catalog"))
