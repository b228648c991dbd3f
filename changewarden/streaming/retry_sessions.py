"""Sessionize step events to track a developer's repeated attempts at a change.

Events are pre-aggregated to one time range per run and 30-minute slot. A session gap cannot fit
within a slot, so sessions can be derived from each developer's ordered slots alone. The number
of slots is bounded by elapsed time, regardless of how many events a developer produces.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewarden.functions.times import MICROS_PER_MINUTE, micros_between, period_index
from changewarden.functions.values import is_true
from changewarden.operators.joins import batch_range_filter, lookup_join
from changewarden.operators.rows import cached
from changewarden.plans.runs.statuses import CLEANUP
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder
from changewarden.streaming.runner import Pace, consume_stream, is_late

SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE

_OWNER_KEYS = ["repo_id", "developer"]
_SESSION_KEYS = [*_OWNER_KEYS, "session_start"]


def _time_range_aggs(
    start_alias: str = "first_at", end_alias: str = "last_at"
) -> list[Column]:
    return [F.min("first_at").alias(start_alias), F.max("last_at").alias(end_alias)]


def summarize_activity(step_events: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate on-time events into a time range and failure flag per known run and slot."""
    is_failure = F.col("done") & F.col("failed") & (F.col("step_name") != CLEANUP)
    time_ranges = (
        step_events.filter(~is_late())
        .groupBy("run_id", period_index("event_at", SESSION_GAP_MICROS).alias("slot"))
        .agg(
            F.min("event_at").alias("first_at"),
            F.max("event_at").alias("last_at"),
            F.bool_or(is_failure).alias("failed"),
        )
    )
    return lookup_join(
        time_ranges, runs.select("run_id", *_OWNER_KEYS).dropna(), "run_id", "inner"
    )


def sessionize_activity(activity: DataFrame) -> DataFrame:
    """Merge the time ranges from ``summarize_activity`` into sessions."""
    owner_window = Window.partitionBy(*_OWNER_KEYS).orderBy("slot")
    gap_micros = micros_between(F.lag("last_at").over(owner_window), "first_at")
    slots = (
        activity.groupBy(*_OWNER_KEYS, "slot")
        .agg(*_time_range_aggs())
        .withColumn("after_pause", is_true(gap_micros > SESSION_GAP_MICROS))
        .select(
            *_OWNER_KEYS,
            "slot",
            F.count_if("after_pause").over(owner_window).alias("session_no"),
        )
    )
    return (
        lookup_join(activity, slots, [*_OWNER_KEYS, "slot"])
        .groupBy(*_OWNER_KEYS, "session_no", "run_id")
        .agg(*_time_range_aggs(), F.bool_or("failed").alias("failed"))
        .groupBy(*_OWNER_KEYS, "session_no")
        .agg(
            *_time_range_aggs("session_start", "session_end"),
            F.count("*").alias("run_count"),
            F.count_if("failed").alias("failed_runs"),
        )
        .drop("session_no")
    )


def _min_time_literal(df: DataFrame, time_col: str, lookback_micros: int = 0) -> Column:
    """Return the earliest time minus the lookback, as a literal to enable Parquet data skipping."""
    micros = df.agg(F.min(F.unix_micros(time_col)) - lookback_micros).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _update_sessions(sessions: Table, activity: DataFrame, incoming: DataFrame) -> None:
    """Recompute sessions affected by new activity and mark superseded ones as not current."""
    within_lookback = F.col("session_end") >= _min_time_literal(
        incoming, "first_at", SESSION_GAP_MICROS
    )
    # Sessions only grow, so old ones can safely be filtered out before commits are merged.
    existing = sessions.read(within_lookback).filter("is_current")
    incoming_starts = incoming.groupBy(*_OWNER_KEYS).agg(
        F.min("first_at").alias("session_start")
    )
    with cached(
        lookup_join(existing, incoming_starts, _OWNER_KEYS, "left_semi")
    ) as reopened:
        cutoffs = (
            incoming_starts.unionByName(reopened.select(*_SESSION_KEYS))
            .groupBy(*_OWNER_KEYS)
            .agg(F.min("session_start").alias("since"))
        )
        recent = activity.filter(
            F.col("first_at") >= _min_time_literal(cutoffs, "since")
        )
        affected = lookup_join(recent, cutoffs, _OWNER_KEYS, "inner").filter(
            F.col("first_at") >= F.col("since")
        )
        with cached(
            sessionize_activity(affected).withColumn("is_current", F.lit(True))
        ) as updated:
            superseded = reopened.join(updated, _SESSION_KEYS, "left_anti")
            sessions.upsert(
                updated.unionByName(superseded.withColumn("is_current", F.lit(False)))
            )


def stream_retry_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Pace = Pace(),
) -> DataFrame:
    """Maintain ``retry_sessions``: activity sessions per developer and repository.

    A gap of more than 30 minutes ends a session. Sessions are visible while in progress. If an
    out-of-order event merges two sessions, the superseded one stays in the table with
    ``is_current`` set to false. The underlying time ranges are logged in ``run_activity``.
    """
    catalog = Estate(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    activity = Table(output / "run_activity")
    sessions = Table(output / "retry_sessions", key=_SESSION_KEYS)

    def process_batch(batch: DataFrame, _: int) -> None:
        runs = catalog.table("runs").filter(batch_range_filter(batch, "run_id"))
        incoming = activity.append(summarize_activity(batch, runs)).read_last_write()
        if sessions.exists():
            _update_sessions(sessions, activity.read(), incoming)
        else:
            sessions.upsert(
                sessionize_activity(activity.read()).withColumn(
                    "is_current", F.lit(True)
                )
            )
        sessions.merge_recent("session_end")
        activity.merge_recent("first_at")

    events = catalog.stream("step_events", config.files_per_batch)
    consume_stream(events, process_batch, output, "retry_sessions", config)
    return sessions.read().filter("is_current").drop("is_current")
