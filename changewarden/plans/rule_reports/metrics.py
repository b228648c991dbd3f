"""Recompute counts, coverage and scores from the violations listed in rule reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import size_or_zero, coalesce_empty_array, sum_of
from changewarden.functions.text import or_empty
from changewarden.functions.values import coalesce_zero, integer_divide
from changewarden.plans.rule_reports.documents import report_violations, valid_reports
from changewarden.sources.estate import Estate

# Scoring weight and penalty factor for each severity.
SEVERITIES = {
    "blocker": (32, 0.5),
    "critical": (16, 0.85),
    "major": (8, 0.95),
    "minor": (4, 1.0),
    "info": (2, 1.0),
}
REPORT_LEVEL_FILE_NO = 0


def total_weight(counts: dict[str, Column]) -> Column:
    """Return the weighted sum of per-severity violation counts."""
    return sum(
        counts[severity] * weight for severity, (weight, _) in SEVERITIES.items()
    )


def weighted_score(counts: dict[str, Column], evaluated: Column) -> Column:
    """Compute a score from 0 to 100, or null if no checks were evaluated.

    The rule engine does not publish its formula. This one is inferred from a sample report.
    """
    max_weight = evaluated.cast("double") * SEVERITIES["blocker"][0]
    score = 100 * F.greatest(
        F.lit(0.0), 1 - F.try_divide(total_weight(counts), max_weight)
    )
    for severity, (_, factor) in SEVERITIES.items():
        score *= F.pow(factor, counts[severity])
    return F.when(evaluated > 0, score)


def _file_scope(file: Column, index: Column) -> Column:
    evaluated = coalesce_zero(file["summaryMetrics"]["evaluated"])
    violations = coalesce_empty_array(file["violations"])
    return F.struct(
        (index + 1).alias("file_no"),
        F.lit(1).cast("bigint").alias("file_count"),
        evaluated.alias("evaluated"),
        F.greatest(evaluated - size_or_zero(violations), F.lit(0)).alias("passed"),
        F.transform(violations, lambda v: F.lower(or_empty(v["severity"]))).alias(
            "severities"
        ),
        file["summaryMetrics"]["violationsBySeverity"].alias("stated_counts"),
    )


def _explode_scopes(rule_reports: DataFrame) -> DataFrame:
    """Explode each valid report into one row per file plus a report-level totals row."""
    report_scope = F.struct(
        F.lit(REPORT_LEVEL_FILE_NO).alias("file_no"),
        size_or_zero("files").alias("file_count"),
        sum_of("files", lambda file: file["evaluated"]).alias("evaluated"),
        sum_of("files", lambda file: file["passed"]).alias("passed"),
        F.flatten("files.severities").alias("severities"),
        F.col("report.globalSummary.summaryMetrics.violationsBySeverity").alias(
            "stated_counts"
        ),
    )
    return (
        valid_reports(rule_reports)
        .withColumn(
            "files", F.transform(coalesce_empty_array("report.fileReport"), _file_scope)
        )
        .select("run_id", F.inline(F.concat(F.array(report_scope), "files")))
    )


def _count_listed_violations(severity: Column) -> Column:
    return size_or_zero("severities") - size_or_zero(
        F.array_remove("severities", severity)
    )


def count_severities(rule_reports: DataFrame) -> DataFrame:
    """Count violations by severity per file and report, zero-filling report-level counts."""
    default_severities = F.when(
        F.col("file_no") == REPORT_LEVEL_FILE_NO, F.lit(list(SEVERITIES))
    )
    all_severities = F.array_union(
        coalesce_empty_array(default_severities), "severities"
    )
    return (
        _explode_scopes(rule_reports)
        .withColumn("severity", F.explode(all_severities))
        .withColumn("violation_count", _count_listed_violations(F.col("severity")))
        .select("run_id", "file_no", "severity", "violation_count")
        .distinct()
    )


def reconcile_severities(rule_reports: DataFrame) -> DataFrame:
    """Return severities whose stated count differs from the number of listed violations."""
    severity = F.col("severity")
    stated_counts = F.col("stated_counts")
    all_severities = F.array_union(
        coalesce_empty_array(F.map_keys(stated_counts)), "severities"
    )
    return (
        _explode_scopes(rule_reports)
        .withColumn("severity", F.explode(all_severities))
        .withColumns(
            {
                "stated": coalesce_zero(stated_counts[severity]),
                "listed": _count_listed_violations(severity),
            }
        )
        .filter(F.col("stated") != F.col("listed"))
        .select("run_id", "file_no", "severity", "stated", "listed")
        .distinct()
    )


def measure_coverage(rule_reports: DataFrame) -> DataFrame:
    """Compute evaluated, violated and passed counts and the pass percentage per file and report."""
    passed, evaluated = (
        F.col(name).cast("decimal(19, 0)") for name in ("passed", "evaluated")
    )
    # Round half up with integer arithmetic; doubles round ties such as 1.005 incorrectly.
    basis_points = integer_divide(passed * 20_000 + evaluated, evaluated * 2)
    return (
        _explode_scopes(rule_reports)
        .select(
            "run_id",
            "file_no",
            "file_count",
            "evaluated",
            size_or_zero("severities").alias("violated"),
            "passed",
            F.when(evaluated > 0, basis_points / 100).otherwise(0.0).alias("coverage"),
        )
        .distinct()
    )


def score_reports(rule_reports: DataFrame) -> DataFrame:
    """Compute the total violation weight and resulting score per file and report."""
    counts = {
        severity: _count_listed_violations(F.lit(severity)) for severity in SEVERITIES
    }
    default_score = F.when(F.col("file_no") == REPORT_LEVEL_FILE_NO, 100.0).otherwise(
        0.0
    )
    return (
        _explode_scopes(rule_reports)
        .select(
            "run_id",
            "file_no",
            total_weight(counts).alias("total_weight"),
            F.coalesce(weighted_score(counts, F.col("evaluated")), default_score).alias(
                "score"
            ),
        )
        .distinct()
    )


def violations_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid reports into one row per violation, with its position in the report."""
    reports = valid_reports(Estate(spark, data_dir).balanced("rule_reports"))
    return report_violations(reports).distinct()


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by severity per file and per report (``file_no`` 0)."""
    return count_severities(Estate(spark, data_dir).balanced("rule_reports"))


def severity_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose stated severity counts do not match their listed violations."""
    return reconcile_severities(Estate(spark, data_dir).balanced("rule_reports"))


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute passed checks and coverage per file and per report (``file_no`` 0)."""
    return measure_coverage(Estate(spark, data_dir).balanced("rule_reports"))


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the severity-weighted score per file and per report (``file_no`` 0)."""
    return score_reports(Estate(spark, data_dir).balanced("rule_reports"))
