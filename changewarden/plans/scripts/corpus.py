"""Identify SQL scripts and count the pending scripts submitted by runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.paths import has_extension
from changewarden.functions.times import week_label
from changewarden.functions.values import coalesce_zero
from changewarden.operators.joins import lookup_join
from changewarden.plans.runs.statuses import EXIT_CODES, USAGE_ERROR
from changewarden.sources.estate import Estate

# 2**14 HyperLogLog registers give a 0.8% standard error with at most 8 KB per sketch.
_SKETCH_PRECISION = 14


def is_script() -> Column:
    """Check whether a row of ``repo_files`` or ``input_files`` is a regular ``.sql`` file."""
    return (F.col("kind") == "file") & has_extension("rel_path", "sql")


def readable_scripts(files: DataFrame) -> DataFrame:
    """Return the scripts with non-null content."""
    return files.filter(is_script() & F.col("content").isNotNull())


def with_input_counts(runs: DataFrame, input_files: DataFrame) -> DataFrame:
    """Add each run's ``entry_count``, ``script_count`` and ``unreadable_count`` (scripts only)."""
    counts = input_files.groupBy("run_id").agg(
        F.count("*").alias("entry_count"),
        F.count_if(is_script()).alias("script_count"),
        F.count_if(is_script() & F.col("content").isNull()).alias("unreadable_count"),
    )
    return runs.join(counts, "run_id", "left").fillna(0, counts.drop("run_id").columns)


def estimate_distinct_scripts(input_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Count submitted scripts and estimate distinct contents, per week and overall (``all``)."""
    scripts = readable_scripts(input_files).select(
        "run_id", F.xxhash64("content").alias("digest")
    )
    run_weeks = runs.select("run_id", week_label("started_at").alias("week_label"))
    weekly = (
        lookup_join(scripts, run_weeks, "run_id", "inner")
        .groupBy("week_label")
        .agg(
            F.count("*").alias("submissions"),
            F.hll_sketch_agg("digest", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    grand_total = weekly.agg(
        F.lit("all").alias("week_label"),
        coalesce_zero(F.sum("submissions")).alias("submissions"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return weekly.unionByName(grand_total).select(
        "week_label",
        "submissions",
        F.hll_sketch_estimate("sketch").alias("distinct_scripts"),
    )


def no_pending_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs that were started without any script, which is a usage error."""
    catalog = Estate(spark, data_dir)
    return (
        with_input_counts(catalog.table("runs"), catalog.table("input_files"))
        .filter(F.col("script_count") == 0)
        .select(
            "run_id",
            "repo_id",
            F.col("entry_count").alias("other_entries"),
            F.lit(USAGE_ERROR).alias("status"),
            F.lit(EXIT_CODES[USAGE_ERROR]).alias("exit_code"),
        )
    )


def distinct_scripts_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct scripts submitted per week to quantify duplicate work."""
    catalog = Estate(spark, data_dir)
    return estimate_distinct_scripts(
        catalog.table("input_files"), catalog.table("runs")
    )
