"""Measure agreement between this library's rule checks and the external rule engine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.paths import file_name
from changewarden.operators.joins import lookup_join
from changewarden.plans.lint.full_ruleset import full_ruleset_check
from changewarden.plans.rule_reports.documents import report_files, valid_reports
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize

_FILE_KEY = ["run_id", "file_name"]
_COUNT_COLUMNS = ["found_by_both", "only_by_library", "only_by_engine"]


def compare_with_engine(
    findings: DataFrame, rule_reports: DataFrame, rule_catalog: DataFrame
) -> DataFrame:
    """For each enabled rule, count the files flagged by the library, the engine, or both.

    ``findings`` must have ``run_id``, ``rel_path`` and ``rule_id`` columns. Only files listed in a
    valid report are compared, and reports identify files by name only.
    """
    reported_files = materialize(
        report_files(valid_reports(rule_reports)).select(
            "run_id",
            F.col("file.fileName").alias("file_name"),
            F.col("file.violations.ruleId").alias("rule_ids"),
        )
    ).dropna(subset="file_name")
    engine_findings = reported_files.select(
        *_FILE_KEY, F.explode("rule_ids").alias("rule_id")
    )
    library_findings = findings.select(
        "run_id", file_name("rel_path").alias("file_name"), "rule_id"
    )
    library_findings = lookup_join(
        library_findings,
        reported_files.select(*_FILE_KEY).distinct(),
        _FILE_KEY,
        "left_semi",
    )
    counts = (
        engine_findings.withColumn("is_reported", F.lit(True))
        .unionByName(library_findings.withColumn("is_reported", F.lit(False)))
        .groupBy(*_FILE_KEY, "rule_id")
        .agg(
            F.bool_or("is_reported").alias("engine"),
            (~F.every("is_reported")).alias("library"),
        )
        .groupBy("rule_id")
        .agg(
            F.count_if(F.col("engine") & F.col("library")).alias("found_by_both"),
            F.count_if(~F.col("engine")).alias("only_by_library"),
            F.count_if(~F.col("library")).alias("only_by_engine"),
        )
    )
    rules = rule_catalog.filter("is_enabled").select("rule_id", "title")
    return rules.join(counts, "rule_id", "left").fillna(0, _COUNT_COLUMNS)


def rule_engine_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the findings of the full ruleset check with the external rule engine's, per rule."""
    catalog = Estate(spark, data_dir)
    reports = catalog.balanced("rule_reports")
    rule_catalog = catalog.table("rule_catalog")
    return compare_with_engine(
        full_ruleset_check(spark, data_dir), reports, rule_catalog
    )
