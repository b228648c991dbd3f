"""Run duration breakdowns and step duration percentiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.times import duration_text, millis_between
from changewarden.functions.values import coalesce_zero
from changewarden.plans.runs.statuses import PASSED
from changewarden.plans.runs.steps import with_outcomes
from changewarden.sources.estate import Estate

PERCENTILES = (50, 90, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def compute_duration_breakdown(runs: DataFrame, run_steps: DataFrame) -> DataFrame:
    """Return each run's wall-clock time, total step duration and slowest step."""
    sort_key = F.struct("duration_ms", -F.col("step_no").cast("bigint"))
    step_stats = (
        run_steps.select("run_id", "step_no", "step_name", "duration_ms")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.sum("duration_ms").alias("steps_ms"),
            F.max_by("step_name", sort_key).alias("slowest_step"),
        )
    )
    total_ms = millis_between("started_at", "ended_at")
    steps_ms = coalesce_zero("steps_ms")
    return runs.join(step_stats, "run_id", "left").select(
        "run_id",
        total_ms.alias("total_ms"),
        steps_ms.alias("steps_ms"),
        (total_ms - steps_ms).alias("gap_ms"),
        "slowest_step",
        duration_text(total_ms).alias("total_text"),
    )


def estimate_percentiles(run_steps: DataFrame) -> DataFrame:
    """Estimate duration percentiles for passed steps, using sketches merged before the shuffle."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx("duration_ms", fractions, _PERCENTILE_ACCURACY)
    return (
        with_outcomes(run_steps)
        .filter(F.col("status") == PASSED)
        .select("run_id", "step_no", "step_name", "duration_ms")
        .distinct()
        .groupBy("step_name")
        .agg(
            F.count("*").alias("step_count"),
            F.max("duration_ms").alias("max_ms"),
            *(
                estimates[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's wall-clock time with its total step duration and find its slowest step."""
    catalog = Estate(spark, data_dir)
    return compute_duration_breakdown(catalog.table("runs"), catalog.table("run_steps"))


def step_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail duration of each step, as a basis for timeouts."""
    return estimate_percentiles(Estate(spark, data_dir).table("run_steps"))
