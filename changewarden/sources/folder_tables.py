"""Load catalog tables from checkout and run directories.

Each ``load_<table>`` function returns the columns of the corresponding table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.errors import UsageError
from changewarden.functions.paths import file_name
from changewarden.functions.text import file_lines
from changewarden.operators.rows import explode_numbered
from changewarden.sources.archives import load_archive_entries
from changewarden.sources.estate import Estate
from changewarden.sources.trees import scan_trees

REPORT_FILE = "report.json"

_SINGLE_FILE_PER_RUN_TABLES = ("rule_reports", "log_lines", "archive_entries")
IMPORTABLE_TABLES = (
    "repo_files",
    "input_files",
    "run_reports",
    *_SINGLE_FILE_PER_RUN_TABLES,
)


def load_repo_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the checkouts at ``root/<repo_id>``, excluding ``.git`` directories."""
    is_worktree_path = ~F.col("rel_path").rlike(r"(?:\A|/)\.git(?:/|\z)")
    files = scan_trees(spark, root, "repo_id", is_worktree_path).drop("modified_at")
    return files.withColumn("cached_sha256", F.lit(None).cast("string"))


def load_input_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the input files under ``root/<run_id>``."""
    return scan_trees(spark, root, "run_id").drop("modified_at")


def load_rule_reports(spark: SparkSession, root: str, rel_path: str) -> DataFrame:
    """Load the rule reports at ``root/<run_id>/<rel_path>``, using mtime as ``received_at``."""
    return scan_trees(spark, root, "run_id", F.col("rel_path") == rel_path).select(
        "run_id", _received_at(), F.col("content").alias("body")
    )


def load_run_reports(spark: SparkSession, root: str) -> DataFrame:
    """Load every ``report.json`` under ``root/<repo_id>``, using its path hash as ``report_id``."""
    return scan_trees(
        spark, root, "repo_id", file_name("rel_path") == REPORT_FILE
    ).select(
        F.xxhash64("repo_id", "rel_path").alias("report_id"),
        "repo_id",
        _received_at(),
        F.col("content").alias("body"),
    )


def load_log_lines(
    spark: SparkSession, root: str, rel_path: str, runs: DataFrame
) -> DataFrame:
    """Load the live logs of the given runs from ``root/<run_id>/<rel_path>``."""
    logs = scan_trees(spark, root, "run_id", F.col("rel_path") == rel_path).join(
        runs, "run_id"
    )
    return explode_numbered(
        logs, file_lines(F.col("content")), "line_no", "line"
    ).select(
        "run_id", "repo_id", "line_no", "line", F.col("modified_at").alias("arrived_at")
    )


def import_folders(
    catalog: Estate,
    table: str,
    root: str,
    rel_path: str | None = None,
    append: bool = False,
) -> None:
    """Load the directories under ``root`` into one of the catalog's ``IMPORTABLE_TABLES``.

    Rule reports, logs and archives are read from ``rel_path`` in each run's directory. Writing to
    an existing table requires ``append``, since loading a tree twice would create duplicates.
    """
    if table in catalog.present_tables() and not append:
        raise UsageError(f"table {table} exists already")
    if table in _SINGLE_FILE_PER_RUN_TABLES and not rel_path:
        raise UsageError(
            f"table {table} needs the path of the file in each run's folder"
        )
    match table:
        case "repo_files":
            df = load_repo_files(catalog.spark, root)
        case "input_files":
            df = load_input_files(catalog.spark, root)
        case "run_reports":
            df = load_run_reports(catalog.spark, root)
        case "rule_reports":
            df = load_rule_reports(catalog.spark, root, rel_path)
        case "log_lines":
            df = load_log_lines(catalog.spark, root, rel_path, catalog.table("runs"))
        case "archive_entries":
            df = load_archive_entries(catalog.spark, root, rel_path)
        case _:
            raise UsageError(f"table {table} cannot be loaded from folders")
    catalog.add(table, df)


def _received_at() -> Column:
    """Return the mtime, or the epoch for unreadable files so they count as invalid reports."""
    return F.coalesce("modified_at", F.timestamp_seconds(F.lit(0))).alias("received_at")
