"""XML changelogs: their entries, the master changelog, the rollback tag and the include graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import first_where
from changewarden.functions.changelog_xml import null_if_not_xml, parse_changelog
from changewarden.functions.paths import has_extension, escapes_root, normalize
from changewarden.functions.text import ColumnOrName, null_if_empty
from changewarden.functions.values import case_when
from changewarden.operators.graphs import MAX_IN_TASK_ROWS, find_reachable
from changewarden.operators.rows import with_pushdown_barrier
from changewarden.operators.skew import build_join_prefilter
from changewarden.plans.repositories.layout import (
    DATABASE_FOLDER,
    profile_repositories,
    read_profiles,
)
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize


def included_path(attribute: Column) -> Column:
    """Normalize an include attribute to a repository-relative path, or null if it is empty."""
    return null_if_empty(normalize(F.translate(attribute, "\\", "/")))


def _referenced_paths(attributes: ColumnOrName) -> Column:
    """Return the distinct repository-relative paths referenced by a changelog's attributes."""
    return F.array_distinct(F.array_compact(F.transform(attributes, included_path)))


def _select_xml_candidates(repo_files: DataFrame) -> DataFrame:
    """Select all readable files, since any can be included, and null out non-XML content."""
    return repo_files.filter(F.col("content").isNotNull()).select(
        "repo_id", "rel_path", null_if_not_xml(F.col("content")).alias("markup")
    )


def list_entries(repo_files: DataFrame) -> DataFrame:
    """Return one row per include and tag, or one ``invalid`` row for an unparseable changelog."""

    def build_entry(kind: str, entry_no: Column, value: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("entry_kind"),
            entry_no.alias("entry_no"),
            value.alias("entry_value"),
        )

    files = repo_files.filter(
        (F.col("kind") == "file")
        & F.col("rel_path").startswith(DATABASE_FOLDER)
        & has_extension("rel_path", "xml")
    )
    entries = F.concat(
        F.transform(
            "changelog.includes", lambda path, i: build_entry("include", i + 1, path)
        ),
        F.transform("changelog.tags", lambda tag, i: build_entry("tag", i + 1, tag)),
    )
    invalid_marker = F.array(
        build_entry("invalid", F.lit(0), F.lit(None).cast("string"))
    )
    return files.withColumn("changelog", parse_changelog("content")).select(
        "repo_id", "rel_path", F.inline(F.coalesce(entries, invalid_marker))
    )


def find_rollback_tag(profiles: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Add the first ``tag`` from the master changelog's first include, or an ``error_kind``.

    That tag marks the state before any change, so rolling back to it reverts all changes.
    """
    master = F.col("master")
    included = F.col("included")
    path = included_path(F.get(master["includes"], 0))
    master_error = case_when(
        [
            (F.col("master_path").isNull(), "no_master"),
            (master.isNull(), "bad_master"),
            (F.array_size(master["includes"]) == 0, "no_includes"),
        ]
    )
    masters = with_pushdown_barrier(
        profiles, "master", parse_changelog("master_content")
    ).withColumns(
        {"rel_path": F.when(~escapes_root(path), path), "master_error": master_error}
    )
    is_in_db_folder = F.col("rel_path").startswith(DATABASE_FOLDER)
    is_candidate = is_in_db_folder | build_join_prefilter(
        masters.filter(~is_in_db_folder), "rel_path"
    )
    files = _select_xml_candidates(repo_files.filter(is_candidate)).withColumn(
        "is_found", F.lit(True)
    )
    tag = first_where(included["tags"], lambda tag: tag != "")
    include_error = case_when(
        [
            (F.col("is_found").isNull(), "include_missing"),
            (included.isNull(), "bad_include"),
            (tag.isNull(), "no_first_tag"),
        ]
    )
    with_include = masters.join(files, ["repo_id", "rel_path"], "left")
    return with_pushdown_barrier(
        with_include, "included", parse_changelog("markup")
    ).select(
        *profiles.columns,
        tag.alias("tag"),
        F.coalesce("master_error", include_error).alias("error_kind"),
    )


def resolve_includes(
    repos: DataFrame, repo_files: DataFrame, in_task_rows: int = MAX_IN_TASK_ROWS
) -> DataFrame:
    """Return every path reachable from a master changelog, with its depth and file state."""
    files = materialize(
        _select_xml_candidates(repo_files)
        .withColumns({"changelog": parse_changelog("markup"), "is_found": F.lit(True)})
        .select("repo_id", F.col("rel_path").alias("node"), "changelog.*", "is_found")
    )
    edges = files.select(
        "repo_id", "node", F.explode(_referenced_paths("includes")).alias("target")
    )
    masters = profile_repositories(repos, repo_files).select(
        "repo_id", F.col("master_path").alias("node")
    )
    state = case_when(
        [
            (F.col("is_found").isNull(), "missing"),
            (F.col("includes").isNull(), "invalid"),
        ],
        "ok",
    )
    return (
        find_reachable(masters.dropna(), edges, in_task_rows)
        .join(files, ["repo_id", "node"], "left")
        .withColumnRenamed("node", "rel_path")
        .select("repo_id", "rel_path", "depth", state.alias("file_state"))
    )


def changelog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the includes and database tags of every changelog, and the files that fail to parse."""
    return list_entries(Estate(spark, data_dir).balanced("repo_files"))


def master_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's master changelog path and the number of candidate files."""
    profiles = read_profiles(Estate(spark, data_dir))
    return profiles.select("repo_id", "master_path", "candidate_count")


def first_rollback_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's rollback tag, or the reason it has none."""
    catalog = Estate(spark, data_dir)
    tags = find_rollback_tag(read_profiles(catalog), catalog.table("repo_files"))
    return tags.select("repo_id", "tag", "error_kind")


def changelog_include_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all changelogs that a deployment would load, including missing and invalid ones."""
    catalog = Estate(spark, data_dir)
    return resolve_includes(catalog.table("repos"), catalog.balanced("repo_files"))
