"""Disk usage of workspaces retained for debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.values import coalesce_zero
from changewarden.operators.joins import lookup_join
from changewarden.plans.runs.teardown import RETAINED, describe_teardown
from changewarden.plans.runs.trends import NO_TEAM
from changewarden.plans.workspaces.archives import get_latest_entries, classify_entries
from changewarden.sources.estate import Estate


def summarize_retention(
    runs: DataFrame, repos: DataFrame, run_steps: DataFrame, archive_entries: DataFrame
) -> DataFrame:
    """Aggregate retained workspaces by team: count, total extracted bytes and oldest run."""
    sizes = (
        get_latest_entries(classify_entries(archive_entries))
        .filter(F.col("kind") == "file")
        .groupBy("run_id")
        .agg(F.sum("size_bytes").alias("size_bytes"))
    )
    retained = (
        describe_teardown(runs, run_steps)
        .filter(F.col("workspace") == RETAINED)
        .join(runs, "run_id")
        .join(sizes, "run_id", "left")
    )
    return (
        lookup_join(retained, repos, "repo_id")
        .fillna({"team": NO_TEAM})
        .groupBy("team")
        .agg(
            F.count("*").alias("workspace_count"),
            F.count_if("keep_workspace").alias("kept_on_request"),
            coalesce_zero(F.sum("size_bytes")).alias("size_bytes"),
            F.min("started_at").alias("oldest_run_at"),
        )
    )


def retained_workspace_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the disk usage of each team's retained workspaces to guide cleanup."""
    table_names = "runs", "repos", "run_steps", "archive_entries"
    return summarize_retention(*map(Estate(spark, data_dir).table, table_names))
