"""Log lines as events: ``[2025-03-04 09:15:02]  INFO   ▸ step.start    step=clone dest="a b"``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import first_where, let
from changewarden.functions.patterns import extract_all, matches
from changewarden.functions.text import after_first, before_first
from changewarden.functions.times import from_utc_wall_clock, utc_date
from changewarden.operators.joins import batch_range_filter, lookup_join
from changewarden.operators.rows import explode_numbered
from changewarden.operators.sequences import Sequences
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize
from changewarden.storage.tables import Table, resolve_output_folder

# Log levels in ascending severity, and the level assigned to unstructured lines.
LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")
RAW = "RAW"

# The record prefix is fixed-width, so its fields are extracted by position and length.
_RECORD_PREFIX = r"^\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\]  (?:DEBUG|INFO |WARN |ERROR)  ▸ "
_TIME, _LEVEL, _BODY_START = (2, 19), (24, 5), 33
_ATTRIBUTE_SEPARATOR = " " * 4

_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_ATTRIBUTE = rf"(?:^| )(\w+=(?:{_QUOTED}|\S*))"
_ESCAPES = {'\\"': '"', "\\n": "\n", "\\r": "\r", "\\t": "\t"}

_EVENT_COLUMNS = ("run_id", "line_no", "logged_at", "log_level", "message", "attr_text")


def parse_lines(log_lines: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``log_level``, ``message`` and ``attr_text``. Supports streaming input.

    Unstructured lines get the level ``RAW``, the full line as their message and a null timestamp.
    """
    line = F.col("line")
    is_record = F.col("logged_at").isNotNull()
    timestamp = from_utc_wall_clock(F.substring(line, *_TIME).try_cast("timestamp_ntz"))
    body = F.substr(line, F.lit(_BODY_START))
    return log_lines.withColumn(
        "logged_at", F.when(matches(line, _RECORD_PREFIX), timestamp)
    ).withColumns(
        {
            "log_level": F.when(
                is_record, F.rtrim(F.substring(line, *_LEVEL))
            ).otherwise(RAW),
            "message": F.when(
                is_record, before_first(body, _ATTRIBUTE_SEPARATOR)
            ).otherwise(line),
            "attr_text": F.when(is_record, after_first(body, _ATTRIBUTE_SEPARATOR)),
        }
    )


def forward_fill_timestamps(events: DataFrame) -> DataFrame:
    """Deduplicate lines and forward-fill raw lines' timestamps from the preceding record."""
    record_timestamp = F.when(F.col("log_level") != RAW, F.col("logged_at"))
    return (
        Sequences.numbered(events.select(*_EVENT_COLUMNS), "run_id", "line_no")
        .with_latest_earlier(earlier_time=record_timestamp)
        .withColumn("logged_at", F.coalesce(record_timestamp, "earlier_time"))
        .select(*_EVENT_COLUMNS)
    )


def escaped(text: Column) -> Column:
    """Escape text for use inside a quoted attribute value."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for escape, character in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unquote(value: Column) -> Column:
    def unescape(segment: Column) -> Column:
        for escape, character in _ESCAPES.items():
            segment = F.replace(segment, F.lit(escape), F.lit(character))
        return segment

    # Split on escaped backslashes first so they cannot form an escape with the next character.
    segments = F.split(F.substring(value, 2, F.length(value) - 2), r"\\\\")
    is_quoted = value.startswith('"') & matches(value, f"^{_QUOTED}$")
    return F.when(
        is_quoted, F.array_join(F.transform(segments, unescape), "\\")
    ).otherwise(value)


def attribute(key: str) -> Column:
    """Return the first value for ``key`` in a parsed line's attributes, unquoted."""
    first_match = first_where(
        extract_all("attr_text", _ATTRIBUTE), lambda attr: attr.startswith(f"{key}=")
    )
    return let(F.substr(first_match, F.lit(len(key) + 2)), _unquote)


def explode_attributes(log_lines: DataFrame) -> DataFrame:
    """Explode each record into one row per ``key=value`` pair, numbered in order and unquoted."""
    candidates = log_lines.filter(F.col("line").contains(_ATTRIBUTE_SEPARATOR))
    records = (
        parse_lines(candidates).select("run_id", "line_no", "attr_text").distinct()
    )
    return (
        explode_numbered(
            records, extract_all("attr_text", _ATTRIBUTE), "attr_no", "attribute"
        )
        .withColumn("written", after_first("attribute", "="))
        .select(
            "run_id",
            "line_no",
            "attr_no",
            before_first("attribute", "=").alias("attr_key"),
            _unquote(F.col("written")).alias("attr_value"),
        )
    )


def log_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the attributes of all log records as key-value rows."""
    return explode_attributes(Estate(spark, data_dir).balanced("log_lines"))


def ingest_execution_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert every log line, parsed or raw, into ``log_events``, partitioned by log date.

    Incremental loads reprocess only runs with new lines. Their existing events are included,
    because a late-arriving record may change the timestamps of raw lines already stored.
    """
    location = resolve_output_folder(spark, output_dir) / "log_events"
    table = Table(location, key=["run_id", "line_no"], partition_by=["log_date"])
    events = parse_lines(Estate(spark, data_dir).balanced("log_lines")).select(
        *_EVENT_COLUMNS
    )
    if table.exists():
        new_events = materialize(table.without_stored_keys(events))
        events_in_range = table.read(batch_range_filter(new_events, "run_id")).drop(
            "log_date"
        )
        existing_events = lookup_join(
            events_in_range,
            new_events.select("run_id").distinct(),
            "run_id",
            "left_semi",
        )
        changes = forward_fill_timestamps(
            new_events.unionByName(existing_events)
        ).subtract(existing_events)
    else:
        changes = forward_fill_timestamps(events)
    table.upsert(changes.withColumn("log_date", utc_date("logged_at")))
    return table.read().drop("log_date")
