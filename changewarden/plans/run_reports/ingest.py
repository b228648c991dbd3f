"""Ingest delivered run reports into run and step tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.times import utc_date
from changewarden.functions.values import is_true
from changewarden.operators.rows import cached, explode_numbered
from changewarden.plans.run_reports.documents import defective, inspect_deliveries
from changewarden.sources.estate import Estate
from changewarden.storage.folders import Location
from changewarden.storage.tables import Table, resolve_output_folder

_RUN_COLUMNS = (
    "repo_id",
    "run_status",
    "started_at",
    "base_branch",
    "total_duration_ms",
)
_STEP_COLUMNS = ("step_name", "step_status", "duration_ms", "error", "trace")


def quarantine(output: Location, deliveries: DataFrame) -> None:
    """Write invalid rows from ``inspect_deliveries`` to ``quarantined_run_reports``."""
    table = Table(output / "quarantined_run_reports", key=["report_id", "received_at"])
    table.insert_new(defective(deliveries))


def latest_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest valid delivery of each report, ignoring any later invalid ones."""
    content = F.struct(
        "received_at",
        "repo_id",
        F.col("report.status").alias("run_status"),
        "started_at",
        "report.base_branch",
        "report.total_duration_ms",
        "report.steps",
        utc_date("started_at").alias("run_date"),
    )
    return (
        deliveries.filter(F.col("defect").isNull())
        .groupBy("report_id")
        .agg(F.max_by(content, "received_at").alias("content"))
        .select("report_id", "content.*")
    )


def _newer_than_stored(reports: DataFrame, stored: DataFrame) -> DataFrame:
    stored = stored.select("report_id", F.col("received_at").alias("stored_at"))
    return (
        reports.join(stored, "report_id", "left")
        .filter(~is_true(F.col("received_at") <= F.col("stored_at")))
        .drop("stored_at")
    )


def _explode_steps(reports: DataFrame) -> DataFrame:
    """Explode reports into one row per step.

    A report with no steps gets a placeholder row (``step_no`` 0) so that the upsert replaces any
    previously stored steps.
    """
    return explode_numbered(
        reports, "steps", "step_no", "step", keep_empty=True
    ).select(
        "report_id",
        "step_no",
        F.col("step.name").alias("step_name"),
        F.col("step.status").alias("step_status"),
        "step.duration_ms",
        "step.error",
        "step.trace",
        "run_date",
    )


def ingest_run_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest delivered run reports, keeping the latest valid version of each.

    Upserts into ``reported_runs`` and ``reported_steps``, both partitioned by start date, and
    quarantines invalid deliveries. Returns all stored steps joined to their runs.
    """
    output = resolve_output_folder(spark, output_dir)
    runs_table, steps_table = (
        Table(output / name, key=["report_id"], partition_by=["run_date"])
        for name in ("reported_runs", "reported_steps")
    )
    with cached(
        inspect_deliveries(Estate(spark, data_dir).balanced("run_reports"))
    ) as deliveries:
        quarantine(output, deliveries)
        reports = latest_valid_deliveries(deliveries)
        if runs_table.exists():
            reports = _newer_than_stored(reports, runs_table.read())
        # Write the run table last because it determines which reports are new. If the job fails
        # between the two writes, a retry just upserts the same steps again.
        steps_table.upsert(_explode_steps(reports))
        runs_table.upsert(reports.drop("steps"))
    joined = steps_table.read().join(runs_table.read(), "report_id")
    return joined.select("report_id", "step_no", *_RUN_COLUMNS, *_STEP_COLUMNS)
