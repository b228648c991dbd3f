"""Quality gate between rule validation and the database. Runs proceed only on an explicit pass."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import size_or_zero
from changewarden.functions.text import concat_text, or_empty, sha256
from changewarden.functions.values import case_when, is_true, coalesce_zero
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import explode_numbered
from changewarden.plans.repositories.layout import RULESET_FILE
from changewarden.plans.rule_reports.documents import parse_reports, valid_reports
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder

# Rule engine statuses that allow a run to proceed, and those that mark a file as failing.
PASSING_STATUSES = ("PASS", "INFO")
FAILING_STATUSES = ("FAIL", "ERROR")
MAX_LISTED_FILES = 5

ACCEPTED = "accepted"
REJECTED = "rejected"
NO_REPORT = "no_report"
NO_RULESET = "no_ruleset"


def _failing_files(report: Column) -> Column:
    files = F.transform(
        report["fileReport"],
        lambda file, i: F.struct(
            (i + 1).alias("file_no"),
            or_empty(file["fileName"]).alias("file_name"),
            file["status"].alias("file_status"),
        ),
    )
    return F.filter(files, lambda file: file["file_status"].isin(*FAILING_STATUSES))


def _format_labelled_list(label: str, items: Column) -> Column:
    return F.when(
        size_or_zero(items) > 0,
        concat_text(label, "=[", F.array_join(items, ", "), "]"),
    )


def rejection_message(report: Column) -> Column:
    """Build a one-line message explaining why the gate rejected a report."""
    summary = report["globalSummary"]
    stated_counts = summary["summaryMetrics"]["violationsBySeverity"]
    formatted_counts = F.transform(
        F.sort_array(F.array_distinct(F.map_keys(stated_counts))),
        lambda severity: concat_text(
            severity, ":", coalesce_zero(stated_counts[severity])
        ),
    )
    return F.concat_ws(
        " ",
        concat_text(
            "SQL rules validation failed: status=", or_empty(summary["status"])
        ),
        # Unlike format_string, format_number rounds the exact binary value: 0.15 becomes 0.1.
        concat_text(
            "score=",
            F.call_function(
                "format_number", coalesce_zero(summary["score"]), F.lit("0.0")
            ),
        ),
        _format_labelled_list("violations", formatted_counts),
        _format_labelled_list(
            "files", F.slice(_failing_files(report), 1, MAX_LISTED_FILES)["file_name"]
        ),
    )


def evaluate_reports(rule_reports: DataFrame) -> DataFrame:
    """Return the gate decision for each delivery. Supports streaming; does not deduplicate."""
    report = F.col("report")
    summary = report["globalSummary"]
    outcome = case_when(
        [
            (report.isNull(), NO_REPORT),
            (summary["status"].isin(*PASSING_STATUSES), ACCEPTED),
        ],
        otherwise=REJECTED,
    )
    return parse_reports(rule_reports).select(
        "run_id",
        "received_at",
        outcome.alias("outcome"),
        (outcome == ACCEPTED).alias("is_open"),
        F.when(report.isNotNull(), or_empty(summary["status"])).alias("report_status"),
        F.when(report.isNotNull(), coalesce_zero(summary["score"])).alias("score"),
        F.when(outcome == REJECTED, rejection_message(report)).alias("message"),
    )


def gate_outcome(has_ruleset: Column, report_outcome: Column) -> Column:
    """Return a run's gate outcome. Without a ruleset, the report is untrusted and ignored."""
    return F.when(~has_ruleset, NO_RULESET).otherwise(
        F.coalesce(report_outcome, F.lit(NO_REPORT))
    )


def evaluate_run_gates(
    runs: DataFrame, repo_files: DataFrame, rule_reports: DataFrame
) -> DataFrame:
    """Return the gate decision for every run, including runs with no ruleset or report."""
    rulesets = repo_files.filter(F.col("rel_path") == RULESET_FILE).select(
        "repo_id", F.lit(True).alias("has_ruleset")
    )
    has_ruleset = is_true("has_ruleset")
    outcome = gate_outcome(has_ruleset, F.col("outcome"))
    detail_columns = ("report_status", "score", "message")
    return (
        lookup_join(runs, rulesets, "repo_id")
        .join(
            evaluate_reports(rule_reports).drop("received_at").distinct(),
            "run_id",
            "left",
        )
        .select(
            "run_id",
            outcome.alias("outcome"),
            (outcome == ACCEPTED).alias("is_open"),
            *(F.when(has_ruleset, F.col(name)).alias(name) for name in detail_columns),
        )
    )


def first_deliveries(
    rule_reports: DataFrame, key: tuple[str, ...] = ("run_id",)
) -> DataFrame:
    """Return the earliest report body and its ``received_at`` timestamp for each key."""
    return rule_reports.groupBy(*key).agg(
        F.min("received_at").alias("received_at"),
        F.min_by("body", "received_at").alias("body"),
    )


def offending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first five failing files in each report, with the total failing file count."""
    reports = valid_reports(Estate(spark, data_dir).balanced("rule_reports"))
    reports = reports.withColumn("offenders", _failing_files(F.col("report")))
    listed_files = F.slice("offenders", 1, MAX_LISTED_FILES)
    return (
        explode_numbered(reports, listed_files, "offender_no", "file")
        .select(
            "run_id",
            "offender_no",
            "file.*",
            size_or_zero("offenders").alias("offender_count"),
        )
        .distinct()
    )


def gate_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection message for each valid report that fails the gate."""
    decisions = evaluate_reports(Estate(spark, data_dir).balanced("rule_reports"))
    return (
        decisions.filter(F.col("outcome") == REJECTED)
        .select("run_id", "message")
        .distinct()
    )


def gate_rule_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decide which runs may proceed to the database. The gate fails closed.

    Inserts each distinct body into ``gate_evidence`` before upserting into ``gate_decisions``.
    """
    catalog = Estate(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    rule_reports = catalog.balanced("rule_reports")
    evidence_key = ("run_id", "body_sha256")
    hashed_reports = rule_reports.withColumn("body_sha256", or_empty(sha256("body")))
    Table(output / "gate_evidence", key=evidence_key).insert_new(
        first_deliveries(hashed_reports, evidence_key)
    )
    decisions = evaluate_run_gates(
        catalog.table("runs"), catalog.table("repo_files"), rule_reports
    )
    return (
        Table(output / "gate_decisions", key=["run_id"])
        .upsert(decisions)
        .read_last_write()
    )
