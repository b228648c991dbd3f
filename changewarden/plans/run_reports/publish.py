"""Publish the JSON report and human-readable execution log for each finished run."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import size_or_zero
from changewarden.functions.text import line_ends, size_bytes
from changewarden.plans.run_reports.documents import (
    JSON_VIEWS,
    read_reports,
    read_reports_to_share,
    report_json,
)
from changewarden.plans.run_reports.rendering import (
    DOCUMENT_VIEWS,
    EXECUTION_LOG_FILE,
    execution_document,
    exported_path,
)
from changewarden.sources.estate import Estate
from changewarden.sources.folder_tables import REPORT_FILE
from changewarden.sources.trees import write_files
from changewarden.storage.tables import Table, resolve_output_folder


def publish_run_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each finished run's redacted JSON report and return it as read back from storage.

    Upserts one document per run into ``published_reports`` as JSON Lines partitioned by start date.
    Each document includes its ``run_id`` to distinguish runs that start in the same second.
    """
    reports = read_reports(Estate(spark, data_dir), JSON_VIEWS)
    location = resolve_output_folder(spark, output_dir) / "published_reports"
    table = Table(
        location, key=["run_id"], partition_by=["run_date"], file_format="json"
    )
    published = table.upsert(reports).read_last_write()
    return published.select(
        "run_id",
        "run_dir",
        "status",
        size_or_zero("steps").alias("step_count"),
        "total_duration_ms",
        report_json().alias("report"),
    )


def publish_execution_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each finished run's redacted execution log, including untruncated traces.

    Upserts one row per run into ``execution_logs``, partitioned by start date.
    """
    documents = read_reports(Estate(spark, data_dir), DOCUMENT_VIEWS).select(
        "run_id", "run_dir", "run_date", execution_document().alias("document")
    )
    location = resolve_output_folder(spark, output_dir) / "execution_logs"
    table = Table(location, key=["run_id"], partition_by=["run_date"])
    published = table.upsert(documents).read_last_write()
    line_count = line_ends("document").cast("bigint")
    return published.select(
        "run_id", "run_dir", line_count.alias("line_count"), "document"
    )


def export_run_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each finished run's report and execution log as plain files, one folder per run.

    Intended for editors and CI systems that cannot read tables. Each export creates a ``folder``
    under ``run_folders`` and is complete once the ``exported_files`` manifest lists its files.
    """
    output = resolve_output_folder(spark, output_dir)
    folder = (output / "run_folders" / uuid.uuid4().hex).path
    documents = F.create_map(
        F.lit(REPORT_FILE),
        report_json(),
        F.lit(EXECUTION_LOG_FILE),
        execution_document(),
    )
    path = exported_path(F.col("name"))
    files = (
        read_reports_to_share(Estate(spark, data_dir), JSON_VIEWS | DOCUMENT_VIEWS)
        .select("*", F.explode(documents).alias("name", "content"))
        .select(
            "run_id",
            path.alias("path"),
            size_bytes("content").alias("size_bytes"),
            "content",
        )
    )
    manifest = write_files(files, folder).withColumn("folder", F.lit(folder))
    return Table(output / "exported_files").replace(manifest).read().drop("folder")
