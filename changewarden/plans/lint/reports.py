"""Lint all pending scripts and build rule reports in the format the quality gate consumes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import size_or_zero, coalesce_empty_array
from changewarden.functions.values import case_when, coalesce_zero
from changewarden.operators.joins import lookup_join
from changewarden.plans.lint.catalog import CatalogRule, collect_pattern_rules
from changewarden.plans.lint.findings import (
    BUILT_IN_RULES,
    CHECK_METHOD,
    find_violations,
)
from changewarden.plans.lint.texts import deduplicate_texts, submissions
from changewarden.plans.rule_reports.metrics import SEVERITIES, weighted_score
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize
from changewarden.storage.tables import Table, resolve_output_folder


def evaluate_scripts(
    input_files: DataFrame, catalog_rules: list[CatalogRule]
) -> DataFrame:
    """Return each pending script's status, ``violations`` array and counts by severity."""
    violation = F.struct(
        "line_no", "col_no", "stmt_no", "rule_id", "severity", "message"
    )
    violations_by_text = (
        find_violations(deduplicate_texts(input_files), catalog_rules)
        .groupBy("text_id")
        .agg(
            F.sort_array(F.collect_list(violation)).alias("violations"),
            *(
                F.count_if(F.lower("severity") == name).alias(name)
                for name in SEVERITIES
            ),
        )
    )
    status = case_when(
        [
            (F.col("text_id").isNull(), "ERROR"),
            (F.col("violations").isNotNull(), "FAIL"),
        ],
        "PASS",
    )
    # Each violation counts as one evaluation, as does each rule with no violations.
    rule_count = len(BUILT_IN_RULES) + len(catalog_rules)
    passed_rule_count = rule_count - size_or_zero(
        F.array_distinct("violations.rule_id")
    )
    return lookup_join(submissions(input_files), violations_by_text, "text_id").select(
        "run_id",
        "rel_path",
        *(coalesce_zero(severity).alias(severity) for severity in SEVERITIES),
        status.alias("file_status"),
        (passed_rule_count + size_or_zero("violations")).alias("evaluated"),
        coalesce_empty_array("violations").alias("violations"),
    )


def with_run_totals(script_results: DataFrame) -> DataFrame:
    """Add a ``run`` struct with the run's status and totals to the ``evaluate_scripts`` output."""
    totals = F.struct(
        F.when(F.every(F.col("file_status") == "PASS"), "PASS")
        .otherwise("FAIL")
        .alias("status"),
        *(F.sum(name).alias(name) for name in ("evaluated", *SEVERITIES)),
    )
    return lookup_join(
        script_results,
        script_results.groupBy("run_id").agg(totals.alias("run")),
        "run_id",
    )


def _report_metric_columns(column_prefix: str = "") -> list[Column]:
    counts = {severity: F.col(column_prefix + severity) for severity in SEVERITIES}
    evaluated = F.col(column_prefix + "evaluated")
    by_severity = F.struct(
        *(count.alias(severity) for severity, count in counts.items())
    )
    metrics = F.struct(
        evaluated.alias("evaluated"), by_severity.alias("violationsBySeverity")
    )
    score = F.round(weighted_score(counts, evaluated), 1)
    return [score.alias("score"), metrics.alias("summaryMetrics")]


def _to_report_violation(violation: Column) -> Column:
    return F.struct(
        violation["rule_id"].alias("ruleId"),
        violation["severity"].alias("severity"),
        violation["message"].alias("message"),
        violation["line_no"].alias("line"),
        violation["col_no"].alias("column"),
    )


def build_reports(scripts: DataFrame) -> DataFrame:
    """Build one JSON rule report ``body`` per run from the ``with_run_totals`` output."""
    file_report = F.struct(
        F.col("rel_path").alias("fileName"),
        F.col("file_status").alias("status"),
        *_report_metric_columns(),
        F.transform("violations", _to_report_violation).alias("violations"),
    )
    summary = F.struct(
        F.col("run.status").alias("status"),
        *_report_metric_columns("run."),
        F.struct(F.lit(CHECK_METHOD).alias("checkMethod")).alias("analyzerMetadata"),
    )
    body = F.to_json(F.struct(summary.alias("globalSummary"), "fileReport"))
    return (
        scripts.groupBy("run_id", "run")
        .agg(F.sort_array(F.collect_list(file_report)).alias("fileReport"))
        .select("run_id", body.alias("body"))
    )


def lint_pending_scripts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check all pending scripts against the script rules; a single violation fails a run.

    Writes ``lint_violations``, ``lint_scripts`` with counts and statuses, and ``lint_reports``
    with one JSON body per run, which can replace the external rule engine's report.
    """
    catalog = Estate(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    catalog_rules = collect_pattern_rules(catalog.table("rule_catalog"))
    script_results = materialize(
        evaluate_scripts(catalog.table("input_files"), catalog_rules)
    )
    violations = script_results.select(
        "run_id",
        "rel_path",
        F.inline("violations"),
        F.lit(CHECK_METHOD).alias("check_method"),
    )
    Table(output / "lint_violations").replace(violations)

    scripts = with_run_totals(script_results)
    Table(output / "lint_reports").replace(build_reports(scripts))
    statuses = scripts.select(
        "run_id",
        "rel_path",
        *SEVERITIES,
        "file_status",
        F.col("run.status").alias("run_status"),
    )
    return Table(output / "lint_scripts").replace(statuses).read()
