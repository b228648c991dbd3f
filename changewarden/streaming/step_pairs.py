"""Pair each step's start event with its finish event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.times import millis_between
from changewarden.functions.values import case_when
from changewarden.operators.joins import batch_range_filter
from changewarden.operators.rows import cached
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder
from changewarden.streaming.runner import Pace, consume_stream, is_late

_STEP_KEYS = ["run_id", "step_name"]
_TIMESTAMP_COLUMNS = ("started_at", "finished_at", "failed_at")


def _with_outcome(pairs: DataFrame) -> DataFrame:
    finished_at = F.col("finished_at")
    outcome = case_when(
        [(finished_at.isNull(), "OPEN"), (F.col("failed_at") == finished_at, "FAILED")],
        "OK",
    )
    duration = millis_between("started_at", finished_at)
    return pairs.withColumns({"outcome": outcome, "duration_ms": duration})


def _get_earliest_timestamps(df: DataFrame) -> DataFrame:
    return df.groupBy(*_STEP_KEYS).agg(
        *(F.min(name).alias(name) for name in _TIMESTAMP_COLUMNS)
    )


def pair_events(step_events: DataFrame) -> DataFrame:
    """Return each step's earliest start, finish and failure timestamps, ignoring late events."""
    done = F.col("done")
    conditions = zip(_TIMESTAMP_COLUMNS, (~done, done, done & F.col("failed")))
    time_cols = (
        F.when(condition, F.col("event_at")).alias(name)
        for name, condition in conditions
    )
    return _get_earliest_timestamps(
        step_events.filter(~is_late()).select(*_STEP_KEYS, *time_cols)
    )


def stream_step_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Pace = Pace(),
) -> DataFrame:
    """Compute each step's start, finish, outcome and duration from the step event stream.

    Each batch's earliest timestamps are merged into ``step_pairs``, so files may arrive in any
    order. ``late_events`` counts dropped events by batch ID, so replays are not double-counted.
    """
    output = resolve_output_folder(spark, output_dir)
    pairs = Table(output / "step_pairs", key=_STEP_KEYS)
    late_counts = Table(output / "late_events", key=["batch_no"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        dropped_count = F.count_if(is_late()).alias("late_events")
        late_counts.upsert(
            batch.agg(F.lit(batch_id).cast("bigint").alias("batch_no"), dropped_count)
        )
        with cached(pair_events(batch)) as step_times:
            if pairs.exists():
                existing = pairs.read(batch_range_filter(step_times, "run_id")).select(
                    step_times.columns
                )
                step_times = _get_earliest_timestamps(
                    step_times.union(existing.join(step_times, _STEP_KEYS, "left_semi"))
                )
            pairs.upsert(_with_outcome(step_times)).merge_recent()
        late_counts.merge_recent()

    events = Estate(spark, data_dir).stream("step_events", config.files_per_batch)
    consume_stream(events, process_batch, output, "step_pairs", config)
    return pairs.read().drop("failed_at")
