"""Resolve a deployment's script execution order and check that it covers all released scripts.

A deployment traverses the changelogs from the master. An ``include`` references a changelog or a
script, an ``includeAll`` every changelog and script under a folder, and a ``sqlFile`` outside any
``rollback`` a script. Paths are relative to the repository root unless they are marked as relative
to their changelog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.changelog_xml import parse_deployed_entries, null_if_not_xml
from changewarden.functions.paths import has_extension
from changewarden.functions.text import ascii_upper, concat_text, null_if_empty
from changewarden.functions.values import case_when, is_true
from changewarden.operators.graphs import (
    MAX_IN_TASK_ROWS,
    find_dfs_paths,
    find_reachable,
)
from changewarden.operators.joins import lookup_join
from changewarden.operators.sequences import Sequences
from changewarden.plans.repositories.changelogs import find_rollback_tag, included_path
from changewarden.plans.repositories.layout import INPUT_FOLDER, profile_repositories
from changewarden.plans.scripts.corpus import is_script
from changewarden.plans.scripts.names import with_name_parts
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize

_CHANGELOG_KEY = ["repo_id", "node"]
# Entry positions (``turn``) are spaced apart so a folder include can expand into its files.
_POSITIONS_PER_ENTRY = 1 << 32


def _expand_folder_includes(folders: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Expand each included folder into one include per changelog and script, ordered by path."""
    path_parts = F.split("rel_path", "/")
    depths = F.sequence(F.lit(0), F.array_size(path_parts) - 1)
    ancestors = F.transform(
        depths, lambda n: F.array_join(F.slice(path_parts, 1, n), "/")
    )
    is_changelog = (F.col("kind") == "file") & has_extension("rel_path", "xml")
    files = repo_files.filter(is_changelog | is_script()).select(
        "repo_id", "rel_path", F.explode(ancestors).alias("target")
    )
    matched_files = lookup_join(files, folders, ["repo_id", "target"], "inner")
    return (
        Sequences.ordered(matched_files, [*_CHANGELOG_KEY, "turn"], ["rel_path"])
        .with_position("place")
        .selectExpr(
            *_CHANGELOG_KEY,
            "turn + place AS turn",
            "'include' AS kind",
            "rel_path AS target"
        )
    )


def _ordered_changelog_entries(repo_files: DataFrame) -> DataFrame:
    """Return each changelog's includes, scripts and tags, with sort key ``turn`` and ``target``."""
    kind = F.col("entry.kind")
    value = F.col("entry.value")
    path = F.when(F.col("entry.is_relative"), concat_text(F.col("node"), "/../", value))
    target = F.when(kind == "tag", value).otherwise(
        included_path(F.coalesce(path, value))
    )
    sort_key = (F.col("place").cast("bigint") * _POSITIONS_PER_ENTRY).alias("turn")
    entries = materialize(
        repo_files.filter(null_if_not_xml(F.col("content")).isNotNull())
        .withColumnRenamed("rel_path", "node")
        .select(
            *_CHANGELOG_KEY,
            F.posexplode(parse_deployed_entries("content")).alias("place", "entry")
        )
        .filter(value != "")
        .select(*_CHANGELOG_KEY, sort_key, kind, null_if_empty(target).alias("target"))
    ).dropna()
    is_folder = F.col("kind") == "folder"
    is_included_script = (F.col("kind") == "include") & has_extension("target", "sql")
    return (
        entries.filter(~is_folder)
        .unionByName(_expand_folder_includes(entries.filter(is_folder), repo_files))
        .withColumn(
            "kind", F.when(is_included_script, "script").otherwise(F.col("kind"))
        )
    )


def _master_changelogs(profiles: DataFrame) -> DataFrame:
    return profiles.select("repo_id", F.col("master_path").alias("node")).dropna()


def find_deployment_gaps(repos: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Reconcile each repository's changelogs with its files, returning one row per mismatched path.

    The ``gap`` is ``missing`` if a deployment references a script that cannot be read, and
    ``never_run`` if a released forward script is not referenced.
    """
    entries = _ordered_changelog_entries(repo_files)
    includes = entries.filter("kind = 'include'").select(*_CHANGELOG_KEY, "target")
    reachable = find_reachable(
        _master_changelogs(profile_repositories(repos, repo_files)), includes
    )
    referenced_scripts = (
        lookup_join(
            entries.filter("kind = 'script'"), reachable, _CHANGELOG_KEY, "left_semi"
        )
        .select(
            "repo_id", F.col("target").alias("rel_path"), F.lit(True).alias("is_named")
        )
        .distinct()
    )
    is_released = is_true(
        ~F.col("is_rollback") & ~F.col("rel_path").startswith(INPUT_FOLDER)
    )
    readable_files = with_name_parts(
        repo_files.filter(F.col("content").isNotNull())
    ).select("repo_id", "rel_path", is_released.alias("is_released"))
    gap = case_when(
        [
            (F.col("is_released").isNull(), "missing"),
            (F.col("is_released") & ~is_true("is_named"), "never_run"),
        ]
    )
    return (
        referenced_scripts.join(readable_files, ["repo_id", "rel_path"], "full")
        .select("repo_id", "rel_path", gap.alias("gap"))
        .dropna(subset="gap")
    )


def plan_deployments(
    repos: DataFrame, repo_files: DataFrame, in_task_rows: int = MAX_IN_TASK_ROWS
) -> DataFrame:
    """Return each deployed script at its first occurrence, with its rollback order and script.

    Each changelog is visited once, at its first include. Scripts after the rollback tag get an
    ``undo_seq`` in reverse execution order. ``undo_path`` is the script with the same name plus an
    ``_RB`` suffix, matched case-insensitively.
    """
    entries = _ordered_changelog_entries(repo_files)
    profiles = profile_repositories(repos, repo_files)
    includes = entries.filter("kind = 'include'").drop("kind")
    dfs_paths = find_dfs_paths(_master_changelogs(profiles), includes, in_task_rows)
    steps = lookup_join(
        entries.filter("kind != 'include'"), dfs_paths, _CHANGELOG_KEY, "inner"
    )
    tags = find_rollback_tag(profiles, repo_files).select("repo_id", "tag")
    steps = lookup_join(
        steps.withColumn("route", F.array_append("route", F.col("turn"))),
        tags,
        "repo_id",
    )

    tag = F.when(F.col("kind") == "tag", F.col("target"))
    first_occurrences = (
        Sequences.ordered(steps, ["repo_id"], ["route"])
        .with_latest_earlier(after_tag=tag, is_undone=F.when(tag == F.col("tag"), True))
        .filter("kind = 'script'")
        .groupBy("repo_id", F.col("target").alias("rel_path"))
        .agg(F.min(F.struct("route", "node", "after_tag", "is_undone")).alias("first"))
        .select("repo_id", "rel_path", "first.*")
    )
    numbered = Sequences.ordered(
        first_occurrences, ["repo_id"], ["route"]
    ).with_position("seq")
    rollbacks = (
        repo_files.filter(is_script())
        .groupBy("repo_id", ascii_upper("rel_path").alias("undo_name"))
        .agg(F.min("rel_path").alias("undo_path"))
    )
    undo_name = F.regexp_replace(ascii_upper("rel_path"), r"\.SQL\z", "_RB.SQL")
    scripts = lookup_join(numbered, numbered.groupBy("repo_id").count(), "repo_id")
    undo_seq = F.when(F.col("is_undone"), F.col("count") - F.col("seq") + 1)
    return lookup_join(
        scripts.withColumn("undo_name", undo_name), rollbacks, rollbacks.columns[:2]
    ).select(
        "repo_id",
        F.col("seq").cast("int"),
        "rel_path",
        F.col("node").alias("changelog_path"),
        "after_tag",
        undo_seq.cast("int").alias("undo_seq"),
        "undo_path",
    )


def deployment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find released scripts that no changelog runs, and changelog entries with a missing script."""
    catalog = Estate(spark, data_dir)
    return find_deployment_gaps(catalog.table("repos"), catalog.table("repo_files"))


def deployment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scripts that a deployment applies, with their execution and rollback order."""
    catalog = Estate(spark, data_dir)
    return plan_deployments(catalog.table("repos"), catalog.table("repo_files"))
