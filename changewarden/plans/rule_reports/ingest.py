"""Ingest rule reports into report, file and violation tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import size_or_zero, sum_of
from changewarden.functions.times import parse_utc
from changewarden.operators.rows import cached
from changewarden.plans.rule_reports.documents import (
    parse_reports,
    report_files,
    report_violations,
)
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder

# Format of the rule engine's analysis timestamp.
ANALYZER_TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"


def summarize_reports(parsed: DataFrame) -> DataFrame:
    """Return one summary row per delivered report, with null metrics for invalid reports."""
    summary = F.col("report.globalSummary")
    files = F.col("report.fileReport")
    is_valid = F.col("report").isNotNull()
    start_timestamp = summary["analyzerMetadata"]["executionStartTimestamp"]
    violation_count = sum_of(files, lambda file: size_or_zero(file["violations"]))
    return parsed.select(
        "run_id",
        F.when(is_valid, "valid").otherwise("invalid").alias("load_state"),
        summary["status"].alias("report_status"),
        summary["score"].alias("score"),
        parse_utc(start_timestamp, ANALYZER_TIMESTAMP_FORMAT).alias("analyzed_at"),
        F.when(is_valid, size_or_zero(files)).alias("file_count"),
        F.when(is_valid, violation_count).alias("violation_count"),
    ).distinct()


def summarize_files(parsed: DataFrame) -> DataFrame:
    """Return one summary row per file in each valid report."""
    return (
        report_files(parsed)
        .select(
            "run_id",
            "file_no",
            F.col("file.fileName").alias("file_name"),
            F.col("file.status").alias("file_status"),
            "file.score",
            "file.summaryMetrics.evaluated",
            size_or_zero("file.violations").alias("violation_count"),
        )
        .distinct()
    )


def _replace_run_details(table: Table, updates: DataFrame, run_ids: DataFrame) -> None:
    """Replace all rows for the given runs, rewriting the table only if a stored row is stale."""
    if table.exists():
        stored = table.read()
        existing_details = stored.join(run_ids, "run_id", "left_semi")
        if not existing_details.subtract(updates).isEmpty():
            table.replace(
                stored.join(run_ids, "run_id", "left_anti").unionByName(updates)
            )
            return
        updates = updates.subtract(existing_details)
    table.append(updates)


def ingest_rule_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest rule engine reports and record runs whose report is missing or invalid.

    Writes to ``reports``, ``report_files`` and ``report_violations``, and stores invalid bodies in
    ``quarantined_rule_reports``. A late-arriving or changed report replaces all rows for its run.
    """
    catalog = Estate(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    is_invalid = F.col("report").isNull()
    deliveries = parse_reports(catalog.balanced("rule_reports"))
    reports_table = Table(output / "reports", key=["run_id"])
    with cached(
        deliveries.withColumn("body", F.when(is_invalid, F.col("body")))
    ) as parsed:
        details_by_table = {
            "quarantined_rule_reports": parsed.filter(is_invalid)
            .drop("report")
            .distinct(),
            "report_files": summarize_files(parsed),
            "report_violations": report_violations(parsed).distinct(),
        }
        for name, df in details_by_table.items():
            _replace_run_details(
                Table(output / name, key=["run_id"]), df, parsed.select("run_id")
            )
        summaries = summarize_reports(parsed)
        new_runs = reports_table.without_stored_keys(
            catalog.table("runs").select("run_id")
        )
        missing_reports = new_runs.join(summaries, "run_id", "left_anti")
        missing_reports = missing_reports.withColumn("load_state", F.lit("absent"))
        reports_table.upsert_changed(
            summaries.unionByName(missing_reports, allowMissingColumns=True)
        )
    return reports_table.read()
