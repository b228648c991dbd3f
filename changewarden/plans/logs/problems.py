"""Count log warnings and errors by step, and find frequent error signatures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.patterns import extract
from changewarden.functions.text import null_if_empty
from changewarden.functions.values import is_true
from changewarden.operators.sequences import Sequences
from changewarden.plans.logs.events import RAW, parse_lines
from changewarden.sources.estate import Estate

NO_STEP = "(none)"
BUILD_ERROR = "[ERROR] "
FREQUENT_PERCENT = 1


def _matches_log_level(level: str, build_prefix: str) -> Column:
    has_build_prefix = (F.col("log_level") == RAW) & F.col("line").startswith(
        build_prefix
    )
    return is_true((F.col("log_level") == level) | has_build_prefix)


def count_problems_by_step(log_lines: DataFrame) -> DataFrame:
    """Count lines, warnings and errors per repository and step without shuffling log text."""
    started_step = F.when(
        F.col("message") == "step.start", extract("attr_text", r"^step=(\S+)")
    )
    lines = parse_lines(log_lines).select(
        "run_id",
        "repo_id",
        "line_no",
        null_if_empty(started_step).alias("opened"),
        _matches_log_level("WARN", "[WARNING]").alias("is_warning"),
        _matches_log_level("ERROR", "[ERROR]").alias("is_error"),
    )
    step_name = F.coalesce("opened", "opened_earlier", F.lit(NO_STEP)).alias(
        "step_name"
    )
    return (
        Sequences.numbered(lines, "run_id", "line_no")
        .with_latest_earlier(opened_earlier=F.col("opened"))
        .groupBy("repo_id", step_name, "run_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_warning").alias("warnings"),
            F.count_if("is_error").alias("errors"),
        )
        .groupBy("repo_id", "step_name")
        .agg(
            *(F.sum(name).alias(name) for name in ("line_count", "warnings", "errors")),
            F.count_if(F.col("errors") > 0).alias("runs_with_errors"),
        )
    )


def error_signature(message: Column) -> Column:
    """Normalize an error message by masking quoted names and numbers."""
    return F.regexp_replace(F.regexp_replace(message, '"[^"]*"', '"?"'), "[0-9]+", "#")


def find_frequent_errors(log_lines: DataFrame) -> DataFrame:
    """Return exact counts for signatures that make up at least one percent of all build errors."""
    signature = error_signature(F.substr("line", F.lit(len(BUILD_ERROR) + 1)))
    counts = (
        log_lines.filter(F.col("line").startswith(BUILD_ERROR))
        .select("run_id", "line_no", signature.alias("signature"))
        .distinct()
        .groupBy("signature")
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.withColumn(
        "total_errors", counts.agg(F.sum("occurrences")).scalar()
    ).filter(F.col("occurrences") * 100 >= F.col("total_errors") * FREQUENT_PERCENT)


def log_problems_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each log line to the step that was running, and count its warnings and errors."""
    return count_problems_by_step(Estate(spark, data_dir).balanced("log_lines"))


def frequent_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent build error signatures in the logs."""
    return find_frequent_errors(Estate(spark, data_dir).table("log_lines"))
