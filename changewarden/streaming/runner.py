"""Run streaming queries that write to tables through ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from changewarden.functions.times import MICROS_PER_HOUR, micros_between
from changewarden.storage.folders import Location

ALLOWED_LATENESS_MICROS = MICROS_PER_HOUR

# Sentinel ID for the empty batch that is processed when no input has arrived yet.
_EMPTY_BATCH_ID = -1


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger settings. By default, process all available input and stop."""

    files_per_batch: int | None = None
    # If set, the job keeps running and polls for new files at this interval.
    poll_seconds: int | None = None


def is_late() -> Column:
    """Return whether a step event took more than an hour to reach the collector.

    Unlike a watermark, this depends only on the event itself, not on the rest of the batch.
    """
    return micros_between("event_at", "arrived_at") > ALLOWED_LATENESS_MICROS


def consume_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: Location,
    checkpoint_name: str,
    config: Pace,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. A batch may be replayed.

    If no input has ever arrived, pass it an empty batch so that its output tables are created.
    """
    checkpoint = output / "_checkpoints" / checkpoint_name
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.path)
        .foreachBatch(process_batch)
    )
    if config.poll_seconds:
        writer = writer.trigger(processingTime=f"{config.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not (checkpoint / "commits").names():
        process_batch(
            stream.sparkSession.createDataFrame([], stream.schema), _EMPTY_BATCH_ID
        )
