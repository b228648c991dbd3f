"""Verdict trends: pass rates, failure recovery times and flaky change sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.text import sha256
from changewarden.functions.times import millis_between, week_label
from changewarden.functions.values import map_values, coalesce_zero, set_fingerprint
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import with_pushdown_barrier
from changewarden.operators.sequences import Sequences
from changewarden.plans.runs.statuses import ABORTED, FAILED, PASSED, USAGE_ERROR
from changewarden.plans.runs.verdicts import first_failures, with_verdicts
from changewarden.plans.scripts.corpus import is_script
from changewarden.sources.estate import Estate

NO_TEAM = "(none)"
ALL = "(all)"

_COUNTED = {
    "passed": PASSED,
    "failed": FAILED,
    "usage_errors": USAGE_ERROR,
    "aborted": ABORTED,
}
_GRAINS = {0b00: "team_week", 0b01: "team", 0b10: "week"}


def _passed_or_failed_runs(runs: DataFrame, run_steps: DataFrame) -> DataFrame:
    return with_verdicts(runs, run_steps).filter(F.col("status").isin(PASSED, FAILED))


def count_verdicts(
    runs: DataFrame, repos: DataFrame, run_steps: DataFrame
) -> DataFrame:
    """Count runs by status per team and week, per team, per week and overall."""
    weekly = (
        lookup_join(
            with_verdicts(runs, run_steps), repos.select("repo_id", "team"), "repo_id"
        )
        .fillna({"team": NO_TEAM})
        .groupBy("team", week_label("started_at").alias("week_label"))
        .agg(
            F.count("*").alias("run_count"),
            *(
                F.count_if(F.col("status") == s).alias(name)
                for name, s in _COUNTED.items()
            ),
        )
    )
    count_cols = ["run_count", *_COUNTED]
    sum_exprs = [coalesce_zero(F.sum(name)).alias(name) for name in count_cols]
    subtotals = weekly.groupingSets(
        [["team", "week_label"], ["team"], ["week_label"]], "team", "week_label"
    ).agg(map_values(F.grouping_id(), _GRAINS).alias("grain"), *sum_exprs)
    # Aggregate separately: a grouping set would omit the grand total when there are no runs.
    grand_total = weekly.agg(F.lit("all").alias("grain"), *sum_exprs)
    return (
        subtotals.unionByName(grand_total, allowMissingColumns=True)
        .fillna(ALL, ["team", "week_label"])
        .select("grain", "team", "week_label", *count_cols)
        .withColumn(
            "pass_rate", F.try_divide("passed", F.col("passed") + F.col("failed"))
        )
    )


def measure_recoveries(runs: DataFrame, run_steps: DataFrame) -> DataFrame:
    """Return each failure streak per repository and developer, with the run that ended it.

    The failures in a streak and the passing run that follows share the same previous passing run,
    so grouping by that run finds both in one aggregation.
    """
    group_cols = ["repo_id", "developer"]
    attempts = _passed_or_failed_runs(runs, run_steps).select(
        *group_cols,
        "run_id",
        "started_at",
        "ended_at",
        (F.col("status") == PASSED).alias("passed"),
    )
    passed = F.col("passed")
    return (
        Sequences.ordered(attempts, group_cols, ["started_at", "run_id"])
        .with_latest_earlier(previous_pass=F.when(passed, F.col("run_id")))
        .groupBy(*group_cols, "previous_pass")
        .agg(
            F.min(F.struct("started_at", "run_id")).alias("opening"),
            F.count_if(~passed).alias("failed_runs"),
            F.max(F.when(passed, F.col("run_id"))).alias("recovery_run_id"),
            F.max(F.when(passed, F.col("ended_at"))).alias("recovered_at"),
        )
        .filter(F.col("failed_runs") > 0)
        .select(
            F.col("opening.run_id").alias("first_run_id"),
            *group_cols,
            F.col("opening.started_at").alias("failed_at"),
            "failed_runs",
            "recovery_run_id",
            millis_between("opening.started_at", "recovered_at").alias("recovery_ms"),
        )
    )


def _fingerprint_change_sets(input_files: DataFrame) -> DataFrame:
    """Fingerprint the script paths and contents of each run whose scripts are all readable."""
    digest = sha256(F.concat(sha256("content"), "rel_path"))
    return (
        with_pushdown_barrier(input_files.filter(is_script()), "digest", digest)
        .groupBy("run_id")
        .agg(
            set_fingerprint("digest").alias("change_set"),
            F.count("*").alias("script_count"),
            F.every(F.col("digest").isNotNull()).alias("is_readable"),
        )
        .filter("is_readable")
    )


def find_flaky_change_sets(
    runs: DataFrame, input_files: DataFrame, run_steps: DataFrame
) -> DataFrame:
    """Find sets of pending scripts that both passed and failed on the same repository."""
    return (
        _passed_or_failed_runs(runs, run_steps)
        .join(_fingerprint_change_sets(input_files), "run_id")
        .join(first_failures(run_steps), "run_id", "left")
        .groupBy("repo_id", "change_set", "script_count")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.count_if(F.col("status") == PASSED).alias("passed_runs"),
            F.count_if(F.col("status") == FAILED).alias("failed_runs"),
            F.array_join(F.sort_array(F.collect_set("step_name")), ",").alias(
                "failing_steps"
            ),
        )
        .filter((F.col("passed_runs") > 0) & (F.col("failed_runs") > 0))
        .select(
            "first_run_id",
            "repo_id",
            "script_count",
            "passed_runs",
            "failed_runs",
            "failing_steps",
        )
    )


def verdict_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report verdict counts and pass rates by team and week, including all subtotals."""
    return count_verdicts(
        *map(Estate(spark, data_dir).table, ("runs", "repos", "run_steps"))
    )


def failure_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of failed attempts and the time to recovery for each failure streak."""
    catalog = Estate(spark, data_dir)
    return measure_recoveries(catalog.table("runs"), catalog.table("run_steps"))


def flaky_change_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical change sets with inconsistent verdicts, which suggest environment issues."""
    catalog = Estate(spark, data_dir)
    input_files = catalog.balanced("input_files")
    return find_flaky_change_sets(
        catalog.table("runs"), input_files, catalog.table("run_steps")
    )
