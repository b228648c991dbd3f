"""Detect secrets leaked in the output of the run that used them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.text import occurrences
from changewarden.operators.rows import explode_numbered
from changewarden.plans.secrecy.masking import with_secrets
from changewarden.sources.estate import Estate


def find_secret_leaks(
    runs: DataFrame, run_steps: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Return one row per text and leaked secret, identifying secrets only by list position."""
    step_texts = run_steps.withColumnRenamed("step_no", "item_no").unpivot(
        ["run_id", "item_no"], ["error", "trace"], "found_in", "text"
    )
    log_texts = log_lines.select(
        "run_id",
        F.col("line_no").alias("item_no"),
        F.lit("log").alias("found_in"),
        F.col("line").alias("text"),
    )
    text, secret = F.col("text"), F.col("secret")
    texts = with_secrets(step_texts.unionByName(log_texts).filter(text != ""), runs)
    is_first_occurrence = F.array_position("secrets", secret) == F.col("secret_no")
    return (
        explode_numbered(texts, "secrets", "secret_no", "secret")
        .filter((secret != "") & text.contains(secret) & is_first_occurrence)
        .withColumn("hits", occurrences(text, secret).cast("bigint"))
        .select("run_id", "found_in", "item_no", "secret_no", "hits")
        .distinct()
    )


def leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each run's own secrets in its step errors, traces and log lines."""
    return find_secret_leaks(
        *map(Estate(spark, data_dir).table, ("runs", "run_steps", "log_lines"))
    )
