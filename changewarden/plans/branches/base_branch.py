"""Detect the base branch of each run's change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.text import after_first, null_if_empty, trim
from changewarden.functions.values import case_when
from changewarden.plans.branches.distances import BRANCHES, measure_distances
from changewarden.sources.estate import Estate


def choose_base_branch(runs: DataFrame, git_commits: DataFrame) -> DataFrame:
    """Choose the upstream branch without its remote prefix, or else the nearest long-lived branch.

    Only runs without an upstream require a commit graph traversal.
    """
    upstream = trim("upstream")
    upstream_branch = null_if_empty(F.coalesce(after_first(upstream, "/"), upstream))
    branch_priority = F.array_position(F.lit(list(BRANCHES)), F.col("branch"))
    nearest_branches = (
        measure_distances(runs.filter(upstream_branch.isNull()), git_commits)
        .groupBy("run_id")
        .agg(F.min(F.struct("distance", branch_priority, "branch")).alias("nearest"))
    )
    detected_by = case_when(
        [
            (upstream_branch.isNotNull(), "upstream"),
            (F.col("nearest").isNotNull(), "merge_base"),
        ],
        "none",
    )
    return runs.join(nearest_branches, "run_id", "left").select(
        "run_id",
        F.coalesce(upstream_branch, "nearest.branch").alias("base_branch"),
        detected_by.alias("detected_by"),
        "nearest.distance",
    )


def detect_base_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each run's base branch from its upstream, falling back to the commit graph."""
    catalog = Estate(spark, data_dir)
    return choose_base_branch(catalog.table("runs"), catalog.table("git_commits"))
