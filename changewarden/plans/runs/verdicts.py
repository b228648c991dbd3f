"""Derive each run's verdict and first failing step from its recorded steps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.redaction import redact_secrets
from changewarden.functions.values import case_when, is_true, coalesce_zero
from changewarden.operators.joins import lookup_join
from changewarden.plans.runs.statuses import (
    ABORTED,
    CLEANUP,
    FAILED,
    INPUT_CHECK,
    PASSED,
    USAGE_ERROR,
    exit_code,
)
from changewarden.plans.runs.steps import is_blocking_step, with_outcomes
from changewarden.sources.estate import Estate


def verdict_aggregates() -> list[Column]:
    """Return the per-run aggregates over ``with_outcomes`` rows that ``verdict`` requires."""
    return [
        F.bool_or(is_blocking_step() & (F.col("step_name") == INPUT_CHECK)).alias(
            "lacks_input"
        ),
        F.bool_or(is_blocking_step()).alias("is_blocked"),
        F.bool_or(F.col("step_name") != CLEANUP).alias("did_work"),
    ]


def verdict() -> Column:
    """Return a run's status. To pass, it must end with a non-cleanup step run and no failures."""
    return case_when(
        [
            (F.col("lacks_input"), USAGE_ERROR),
            (F.col("is_blocked"), FAILED),
            (F.col("ended_at").isNull() | ~is_true("did_work"), ABORTED),
        ],
        otherwise=PASSED,
    )


def with_verdicts(runs: DataFrame, run_steps: DataFrame) -> DataFrame:
    """Add each run's ``status`` and ``step_count``."""
    step_summary = (
        with_outcomes(run_steps)
        .groupBy("run_id")
        .agg(*verdict_aggregates(), F.count_distinct("step_no").alias("step_count"))
    )
    return runs.join(step_summary, "run_id", "left").select(
        *runs.columns,
        verdict().alias("status"),
        coalesce_zero("step_count").alias("step_count")
    )


def first_failures(run_steps: DataFrame) -> DataFrame:
    """Return the first blocking step of each run that has one. Errors are not yet redacted."""
    step = F.struct(
        "step_no", "step_name", F.col("status").alias("step_status"), "error"
    )
    return (
        with_outcomes(run_steps)
        .filter(is_blocking_step())
        .groupBy("run_id")
        .agg(F.min_by(step, "step_no").alias("step"))
        .select("run_id", "step.*")
    )


def explain_failures(run_steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each failed run's first blocking step, redacted error and count of earlier steps."""
    failures = first_failures(run_steps)
    stop_steps = failures.select("run_id", F.col("step_no").alias("stop_no"))
    prior_step_counts = (
        lookup_join(
            run_steps.select("run_id", "step_no"), stop_steps, "run_id", "inner"
        )
        .filter(F.col("step_no") < F.col("stop_no"))
        .groupBy("run_id")
        .agg(F.count_distinct("step_no").alias("steps_before"))
    )
    return (
        failures.join(prior_step_counts, "run_id", "left")
        .join(runs, "run_id", "left")
        .select(
            "run_id",
            "repo_id",
            "step_no",
            "step_name",
            "step_status",
            redact_secrets("error", "secrets").alias("error"),
            coalesce_zero("steps_before").alias("steps_before"),
        )
    )


def run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's recorded steps into a status and an exit code."""
    catalog = Estate(spark, data_dir)
    return with_verdicts(catalog.table("runs"), catalog.table("run_steps")).select(
        "run_id", "status", exit_code(F.col("status")).alias("exit_code"), "step_count"
    )


def first_failing_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first failing step and its error for each failed run."""
    catalog = Estate(spark, data_dir)
    return explain_failures(catalog.table("run_steps"), catalog.table("runs"))
