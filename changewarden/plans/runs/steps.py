"""Derive step outcomes, parse step traces and validate step order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import first_where, matching_condition_names
from changewarden.functions.text import concat_text, trim
from changewarden.functions.values import case_when, is_true, map_values, coalesce_zero
from changewarden.operators.sequences import Sequences
from changewarden.plans.runs.statuses import (
    ABORTED,
    CLEANUP,
    FAILED,
    PASSED,
    STEP_ORDER,
)
from changewarden.sources.estate import Estate

# Markers in Maven and git output.
BUILD_FAILURE = "BUILD FAILURE"
HEAD_LINE = "HEAD is now at "

# Error messages for build containers, which report only their raw result.
CANCELLED_ERROR = "context cancelled"
EXIT_ERROR = "maven container exited with code "
BUILD_FAILURE_ERROR = "BUILD FAILURE detected in Maven output"


def with_outcomes(run_steps: DataFrame) -> DataFrame:
    """Derive ``status`` and ``error`` for steps that ran in a build container.

    Maven can log a build failure and still exit with 0, so the trace is checked too. Rows are
    not deduplicated, since most downstream aggregations are unaffected by duplicates.
    """
    exit_code = F.coalesce("exit_code", F.lit(1))
    outcomes = [
        (F.col("status").isNotNull(), F.col("status"), F.col("error")),
        (F.col("cancelled"), ABORTED, CANCELLED_ERROR),
        (exit_code != 0, FAILED, concat_text(EXIT_ERROR, exit_code)),
        (F.col("trace").contains(BUILD_FAILURE), FAILED, BUILD_FAILURE_ERROR),
    ]
    return run_steps.withColumns(
        {
            "status": case_when(
                [(condition, status) for condition, status, _ in outcomes], PASSED
            ),
            "error": case_when(
                [(condition, error) for condition, _, error in outcomes]
            ),
        }
    ).drop("exit_code", "cancelled")


def is_blocking_step() -> Column:
    """Check whether a ``with_outcomes`` row prevents its run from passing. Cleanup never blocks."""
    return (F.col("step_name") != CLEANUP) & (F.col("status") != PASSED)


def parse_traces(run_steps: DataFrame) -> DataFrame:
    """The commit line and the build failure marker of each step that has a trace."""
    trace = F.col("trace")
    lines = F.transform(F.split(trace, "\n"), lambda line: trim(line))
    head_line = first_where(lines, lambda line: line.startswith(HEAD_LINE))
    return (
        run_steps.filter(trace != "")
        .select(
            "run_id",
            "step_no",
            "step_name",
            F.when(trace.contains(HEAD_LINE), head_line).alias("head_line"),
            trace.contains(BUILD_FAILURE).alias("build_failure"),
        )
        .distinct()
    )


def audit_step_order(run_steps: DataFrame) -> DataFrame:
    """Validate steps against the expected sequence, returning one row per step and problem."""
    step_name = F.col("step_name")
    ranks = {step: rank for rank, step in enumerate(STEP_ORDER)}
    steps = with_outcomes(run_steps).select(
        "run_id",
        "step_no",
        step_name,
        map_values(step_name, ranks).alias("rank"),
        F.when(is_blocking_step(), True).alias("failure"),
    )
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    problem_conditions = {
        "unknown_step": rank.isNull(),
        "out_of_order": rank <= previous_rank,
        "gap": (step_name != CLEANUP) & (rank > coalesce_zero(previous_rank) + 1),
        "after_failure": (step_name != CLEANUP) & is_true("earlier_failure"),
    }
    sequence_problems = (
        Sequences.numbered(steps, "run_id", "step_no")
        .with_latest_earlier(previous_rank=rank, earlier_failure=F.col("failure"))
        .select(
            "run_id",
            "step_no",
            F.explode(matching_condition_names(problem_conditions)).alias("problem"),
            step_name,
        )
    )
    missing_cleanup = (
        run_steps.groupBy("run_id")
        .agg(
            F.max("step_no").alias("step_no"),
            F.max_by(step_name, "step_no").alias("step_name"),
        )
        .filter(step_name != CLEANUP)
        .withColumn("problem", F.lit("no_final_cleanup"))
    )
    return sequence_problems.unionByName(missing_cleanup)


def step_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's status and error message, deriving them for build container steps."""
    steps = with_outcomes(Estate(spark, data_dir).table("run_steps"))
    return steps.select("run_id", "step_no", "step_name", "status", "error").distinct()


def trace_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the checked-out commit and any build failure from the traces of steps."""
    return parse_traces(Estate(spark, data_dir).table("run_steps"))


def step_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps that are unknown, out of order, skipped or executed after a failure."""
    return audit_step_order(Estate(spark, data_dir).table("run_steps"))
