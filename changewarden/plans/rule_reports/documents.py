"""Parse JSON rule reports and flatten their files and violations into rows.

Bodies are parsed in the scan stage. Duplicate deliveries are dropped afterwards, from each query's
narrow projection, so report bodies are never shuffled just for deduplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changewarden.functions.json_documents import parse_document
from changewarden.operators.rows import with_pushdown_barrier, explode_numbered

_METRICS = "struct<evaluated: bigint, violationsBySeverity: map<string, bigint>>"
_VIOLATION = (
    "ruleId: string, severity: string, message: string, line: bigint, column: bigint"
)


def report_schema(*violation_fields: str) -> str:
    """Return the DDL schema used to validate reports, extended with any ``violation_fields``."""
    return f"""
        globalSummary struct<
            status: string,
            score: double,
            summaryMetrics: {_METRICS},
            analyzerMetadata: struct<executionStartTimestamp: string>
        >,
        fileReport array<struct<
            fileName: string,
            status: string,
            score: double,
            summaryMetrics: {_METRICS},
            violations: array<struct<{", ".join([_VIOLATION, *violation_fields])}>>
        >>
    """


def parse_reports(rule_reports: DataFrame) -> DataFrame:
    """Add the parsed ``report`` column, which is null if the body is invalid."""
    report = parse_document(F.col("body"), StructType.fromDDL(report_schema()))
    return with_pushdown_barrier(rule_reports, "report", report)


def valid_reports(rule_reports: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``report`` of every delivery with a valid body."""
    return (
        parse_reports(rule_reports)
        .filter(F.col("report").isNotNull())
        .select("run_id", "report")
    )


def report_files(reports: DataFrame) -> DataFrame:
    """Explode parsed reports into one row per ``file``, with its position in ``file_no``."""
    return explode_numbered(reports, "report.fileReport", "file_no", "file").drop(
        "report"
    )


def report_violations(reports: DataFrame) -> DataFrame:
    """Explode parsed reports into one row per listed violation, without normalizing values."""
    return explode_numbered(
        report_files(reports), "file.violations", "violation_no", "violation"
    ).select(
        "run_id",
        "file_no",
        "violation_no",
        F.col("file.fileName").alias("file_name"),
        F.col("file.status").alias("file_status"),
        F.col("violation.ruleId").alias("rule_id"),
        "violation.severity",
        "violation.message",
        F.col("violation.line").try_cast("int").alias("line_no"),
        F.col("violation.column").try_cast("int").alias("col_no"),
    )
