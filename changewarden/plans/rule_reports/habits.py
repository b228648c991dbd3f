"""Most frequently violated rules per team, and violation churn between consecutive attempts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewarden.functions.arrays import flat_map, size_or_zero, coalesce_empty_array
from changewarden.functions.text import or_empty
from changewarden.operators.joins import lookup_join
from changewarden.operators.sequences import Sequences
from changewarden.plans.rule_reports.documents import report_violations, valid_reports
from changewarden.plans.runs.trends import NO_TEAM
from changewarden.sources.estate import Estate

TOP_RULES = 5


def rank_rules(
    rule_reports: DataFrame, runs: DataFrame, repos: DataFrame, rule_catalog: DataFrame
) -> DataFrame:
    """Return each team's most violated rules, with violation and run counts."""
    counts_per_run = (
        report_violations(valid_reports(rule_reports))
        .select(
            "run_id", "file_no", "violation_no", or_empty("rule_id").alias("rule_id")
        )
        .distinct()
        .groupBy("run_id", "rule_id")
        .count()
    )
    run_teams = lookup_join(runs, repos, "repo_id").select("run_id", "team")
    rank_window = Window.partitionBy("team").orderBy(
        F.desc("violation_count"), "rule_id"
    )
    return (
        lookup_join(counts_per_run, run_teams, "run_id")
        .fillna({"team": NO_TEAM})
        .groupBy("team", "rule_id")
        .agg(F.sum("count").alias("violation_count"), F.count("*").alias("run_count"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= TOP_RULES)
        .join(rule_catalog, "rule_id", "left")
        .select("team", "place", "rule_id", "title", "violation_count", "run_count")
    )


def _distinct_findings(report: Column) -> Column:
    """Return a report's distinct findings, ignoring line numbers since other edits shift them."""

    def build_finding_keys(file: Column) -> Column:
        return F.transform(
            file["violations"],
            lambda v: F.to_json(
                F.array(*map(or_empty, (file["fileName"], v["ruleId"], v["message"])))
            ),
        )

    return F.array_distinct(
        coalesce_empty_array(flat_map(report["fileReport"], build_finding_keys))
    )


def compare_consecutive_reports(rule_reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Count new, resolved and unchanged findings since the developer's prior report on a repo."""
    findings = valid_reports(rule_reports).select(
        "run_id", _distinct_findings(F.col("report")).alias("findings")
    )
    partition_columns = ["repo_id", "developer"]
    attempts = findings.distinct().join(
        runs.select("run_id", *partition_columns, "started_at"), "run_id"
    )
    unchanged_count = size_or_zero(F.array_intersect("findings", "previous.findings"))
    return (
        Sequences.ordered(attempts, partition_columns, ["started_at", "run_id"])
        .with_latest_earlier(previous=F.struct("run_id", "findings"))
        .dropna(subset="previous")
        .select(
            "run_id",
            F.col("previous.run_id").alias("previous_run_id"),
            (size_or_zero("findings") - unchanged_count).alias("introduced"),
            (size_or_zero("previous.findings") - unchanged_count).alias("resolved"),
            unchanged_count.alias("kept"),
        )
    )


def top_rules_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently violated rules for each team."""
    catalog = Estate(spark, data_dir)
    lookup_tables = map(catalog.table, ("runs", "repos", "rule_catalog"))
    return rank_rules(catalog.balanced("rule_reports"), *lookup_tables)


def violation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each attempt's new, resolved and unchanged findings relative to the previous one."""
    catalog = Estate(spark, data_dir)
    return compare_consecutive_reports(
        catalog.balanced("rule_reports"), catalog.table("runs")
    )
