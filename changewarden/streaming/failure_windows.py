"""Hourly failure rates per step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.times import MICROS_PER_HOUR, period_index
from changewarden.operators.joins import batch_range_filter, lookup_join
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder
from changewarden.streaming.runner import Pace, consume_stream, is_late

_WINDOW_KEYS = ["hour_no", "step_name"]


def _deduplicate_finishes(finishes: DataFrame) -> DataFrame:
    return finishes.groupBy(*_WINDOW_KEYS, "run_id", "failed", "event_at").agg(
        F.min("arrived_at").alias("arrived_at")
    )


def _get_finishes_in_affected_windows(
    incoming: DataFrame, history: DataFrame
) -> DataFrame:
    """Return all deduplicated finish events, old and new, in windows affected by ``incoming``."""
    candidates = history.filter(batch_range_filter(incoming, "hour_no"))
    windows = incoming.select(*_WINDOW_KEYS).distinct()
    return _deduplicate_finishes(
        lookup_join(candidates, windows, _WINDOW_KEYS, "left_semi")
    )


def _aggregate_hourly_metrics(finishes: DataFrame) -> DataFrame:
    window_start = F.timestamp_micros(F.col("hour_no") * MICROS_PER_HOUR)
    return (
        finishes.groupBy(window_start.alias("window_start"), "step_name")
        .agg(
            F.count_if(~is_late()).alias("finished"),
            F.count_if(~is_late() & F.col("failed")).alias("failures"),
            F.count_if(is_late()).alias("late_count"),
        )
        .withColumn("failure_rate", F.try_divide("failures", "finished"))
    )


def stream_failure_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Pace = Pace(),
) -> DataFrame:
    """Maintain ``hourly_failures``: finish, failure and late-finish counts per step and hour.

    A finish event redelivered days later is a duplicate rather than a late event, and a watermark
    cannot distinguish the two. Finish events are therefore logged in ``step_finishes``, and each
    batch recomputes the affected hourly windows from that log.
    """
    output = resolve_output_folder(spark, output_dir)
    finish_log = Table(output / "step_finishes")
    metrics = Table(output / "hourly_failures", key=["window_start", "step_name"])

    def process_batch(batch: DataFrame, _: int) -> None:
        is_first_batch = not finish_log.exists()
        incoming = finish_log.append(_deduplicate_finishes(batch)).read_last_write()
        finishes = (
            incoming
            if is_first_batch
            else _get_finishes_in_affected_windows(incoming, finish_log.read())
        )
        metrics.upsert(_aggregate_hourly_metrics(finishes)).merge_recent()
        finish_log.merge_recent("hour_no", "run_id")

    events = Estate(spark, data_dir).stream("step_events", config.files_per_batch)
    hourly_events = events.withColumn(
        "hour_no", period_index("event_at", MICROS_PER_HOUR)
    )
    consume_stream(
        hourly_events.filter("done"), process_batch, output, "failure_windows", config
    )
    return metrics.read()
