"""Maintain the latest status per repository and branch by merging daily deliveries."""

from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.text import or_empty
from changewarden.functions.times import MICROS_PER_DAY, utc_date
from changewarden.operators.rows import cached
from changewarden.plans.run_reports.documents import inspect_deliveries
from changewarden.plans.run_reports.ingest import quarantine
from changewarden.plans.runs.statuses import PASSED
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder

DAYS_PER_BATCH = 35

_BRANCH_KEY = ["repo_id", "base_branch"]


def _to_branch_statuses(deliveries: DataFrame) -> DataFrame:
    status = F.col("report.status")
    return deliveries.filter(F.col("defect").isNull()).select(
        "repo_id",
        or_empty("report.base_branch").alias("base_branch"),
        "report_id",
        status,
        "started_at",
        "received_at",
        F.when(status == PASSED, F.col("started_at")).alias("last_passed_at"),
    )


def merge_statuses(statuses: DataFrame) -> DataFrame:
    """Keep the latest status per branch. The merge is commutative, associative and idempotent."""
    sort_key = F.struct("started_at", "report_id", "received_at")
    latest = F.max_by(
        F.struct("report_id", "status", "started_at", "received_at"), sort_key
    )
    return (
        statuses.groupBy(*_BRANCH_KEY)
        .agg(latest.alias("latest"), F.max("last_passed_at").alias("last_passed_at"))
        .select(*_BRANCH_KEY, "latest.*", "last_passed_at")
    )


def _merge_batch(table: Table, deliveries: DataFrame) -> None:
    updates = merge_statuses(_to_branch_statuses(deliveries))
    if table.exists():
        existing_statuses = table.read().join(updates, _BRANCH_KEY, "left_semi")
        updates = merge_statuses(updates.unionByName(existing_statuses))
    table.upsert(updates)


def _delivery_days(run_reports: DataFrame) -> DataFrame:
    """Summarize deliveries per day. Late-arriving data changes a day's row, forcing a re-merge."""
    return run_reports.groupBy(utc_date("received_at").alias("day")).agg(
        F.count("*").alias("deliveries"), F.max("received_at").alias("last_received_at")
    )


def _utc_midnight(day: date, days_later: int = 0) -> Column:
    return F.timestamp_micros((F.unix_date(F.lit(day)) + days_later) * MICROS_PER_DAY)


def _filter_by_delivery_days(
    run_reports: DataFrame, days: tuple[date, ...]
) -> DataFrame:
    """Filter deliveries to ``days`` (must be sorted). The range predicate pushes down to Parquet."""
    if not days:
        return run_reports.limit(0)
    lower_bound = _utc_midnight(days[0])
    upper_bound = _utc_midnight(days[-1], days_later=1)
    is_within_bounds = F.col("received_at").between(lower_bound, upper_bound)
    return run_reports.filter(is_within_bounds & utc_date("received_at").isin(*days))


def upsert_branch_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Incrementally update the latest status of each repository and branch.

    Upserts into ``branch_status``, checkpoints each processed day in ``merged_days`` and
    quarantines invalid deliveries. A backlog is merged ``days_per_batch`` days at a time; an
    interrupted job resumes after the last completed batch.
    """
    catalog = Estate(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    status_table = Table(output / "branch_status", key=_BRANCH_KEY)
    checkpoint_table = Table(output / "merged_days", key=["day"])
    pending = _delivery_days(catalog.table("run_reports"))
    if checkpoint_table.exists():
        pending = pending.subtract(checkpoint_table.read())
    with cached(pending):
        days = sorted(row.day for row in pending.select("day").collect())
        # If no days are pending, process one empty batch to ensure the tables exist.
        for batch in batched(days, days_per_batch) if days else [()]:
            batch_reports = _filter_by_delivery_days(
                catalog.balanced("run_reports"), batch
            )
            with cached(inspect_deliveries(batch_reports)) as deliveries:
                quarantine(output, deliveries)
                _merge_batch(status_table, deliveries)
            checkpoint_table.upsert(pending.filter(F.col("day").isin(*batch)))
    return status_table.read().drop("received_at")
