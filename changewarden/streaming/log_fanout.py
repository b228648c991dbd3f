"""Fan out a stream of log lines to a level-filtered sink and an unfiltered sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.errors import UsageError
from changewarden.operators.rows import cached
from changewarden.plans.logs.events import LEVELS, RAW, parse_lines
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder
from changewarden.streaming.runner import Pace, consume_stream

_LINE_KEYS = ["run_id", "line_no"]


def _summarize_sink(sink_name: str, table: Table) -> DataFrame:
    return (
        table.read()
        .groupBy(F.lit(sink_name).alias("sink"), "run_id", "log_level")
        .agg(F.count("*").alias("line_count"), F.max("line_no").alias("last_line_no"))
    )


def stream_log_fanout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Pace = Pace(),
    log_level: str = "INFO",
) -> DataFrame:
    """Write log lines to a filtered and an unfiltered sink, and return line counts for each.

    ``console_log`` receives raw build output and records at or above ``log_level``. ``file_log``
    receives every line, but only after the console write succeeds. Lines are deduplicated against
    each sink rather than streaming state, so duplicates are dropped however late they arrive.
    """
    if log_level not in LEVELS:
        raise UsageError(f"the log level must be one of {', '.join(LEVELS)}")
    output = resolve_output_folder(spark, output_dir)
    console_sink, file_sink = (
        Table(output / name, key=_LINE_KEYS) for name in ("console_log", "file_log")
    )
    console_filter = F.col("log_level").isin(RAW, *LEVELS[LEVELS.index(log_level) :])

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(
            parse_lines(batch.distinct()).select(*batch.columns, "log_level")
        ) as lines:
            console_sink.insert_new(lines.filter(console_filter)).merge_recent()
            file_sink.insert_new(lines).merge_recent()

    log_lines = Estate(spark, data_dir).stream("log_lines", config.files_per_batch)
    consume_stream(
        log_lines.drop("arrived_at"), process_batch, output, "log_fanout", config
    )
    return _summarize_sink("console", console_sink).unionByName(
        _summarize_sink("file", file_sink)
    )
