"""Track runs that have not completed cleanup and may have left orphaned containers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.times import MICROS_PER_MINUTE, micros_between
from changewarden.operators.rows import cached
from changewarden.plans.runs.statuses import CLEANUP
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder
from changewarden.streaming.runner import Pace, consume_stream

STALE_AFTER_MICROS = 30 * MICROS_PER_MINUTE


def _aggregate_by_step(activity: DataFrame) -> DataFrame:
    return activity.groupBy("run_id", "step_name").agg(
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
        F.bool_or("done").alias("done"),
    )


def _union_with_existing(table: Table, df: DataFrame) -> DataFrame:
    return df.unionByName(table.read()) if table.exists() else df


def _summarize_runs(open_steps: DataFrame, max_event_time: DataFrame) -> DataFrame:
    is_stale = (
        micros_between("last_event_at", max_event_time.scalar()) > STALE_AFTER_MICROS
    )
    return (
        open_steps.groupBy("run_id")
        .agg(
            F.min("first_event_at").alias("first_event_at"),
            F.max("last_event_at").alias("last_event_at"),
            F.count_if("done").alias("finished_steps"),
        )
        .withColumn("run_state", F.when(is_stale, "stale").otherwise("open"))
    )


def stream_open_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Pace = Pace(),
) -> DataFrame:
    """Maintain ``open_runs``, the runs with no completed cleanup, and mark inactive ones as stale.

    A late event must never reopen a run, so IDs in ``closed_runs`` are retained indefinitely.
    ``open_steps`` holds step details for open runs only, and ``event_clock`` the latest event time.
    """
    output = resolve_output_folder(spark, output_dir)
    closed_runs = Table(output / "closed_runs", key=["run_id"])
    open_steps = Table(output / "open_steps")
    open_runs = Table(output / "open_runs")
    event_clock = Table(output / "event_clock")

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(
            _aggregate_by_step(_union_with_existing(open_steps, batch))
        ) as steps:
            completed_cleanups = steps.filter(
                (F.col("step_name") == CLEANUP) & F.col("done")
            )
            closed_runs.insert_new(completed_cleanups.select("run_id")).merge_recent()
            event_times = _union_with_existing(
                event_clock, steps.select("last_event_at")
            )
            event_clock.replace(
                event_times.agg(F.max("last_event_at").alias("last_event_at"))
            )
            open_steps.replace(closed_runs.without_stored_keys(steps))
        open_runs.replace(_summarize_runs(open_steps.read(), event_clock.read()))

    events = Estate(spark, data_dir).stream("step_events", config.files_per_batch)
    time_cols = (
        F.col("event_at").alias(name) for name in ("first_event_at", "last_event_at")
    )
    consume_stream(
        events.select("run_id", "step_name", "done", *time_cols),
        process_batch,
        output,
        "open_runs",
        config,
    )
    return open_runs.read()
