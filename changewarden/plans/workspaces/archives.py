"""Validate and restore the workspace archives returned by build containers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.paths import normalize
from changewarden.functions.text import concat_text
from changewarden.functions.values import case_when
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import with_pushdown_barrier
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder

TARGET_FOLDER = "/srv/out"
UNPACKED_KINDS = ("file", "dir", "symlink")
KEPT = "kept"


def classify_entries(
    archive_entries: DataFrame, target_folder: str = TARGET_FOLDER
) -> DataFrame:
    """Add each entry's ``decision`` and, if it is kept, its target-relative ``clean_path``."""
    target = target_folder.strip("/") + "/"
    name = F.col("entry_name")
    # Strip leading "../" segments, since ".." at the file system root resolves to the root.
    destination = F.regexp_replace(
        normalize(concat_text(target, name)), r"\A(?:\.\./)++", ""
    )
    decision = case_when(
        [
            (concat_text("/", name, "/").contains("/.git/"), "git_metadata"),
            (~concat_text(F.col("destination"), "/").startswith(target), "escapes"),
            (~F.col("kind").isin(*UNPACKED_KINDS), "special_kind"),
        ],
        otherwise=KEPT,
    )
    clean_path = F.when(
        decision == KEPT, F.substr("destination", F.lit(len(target) + 1))
    )
    return (
        with_pushdown_barrier(archive_entries, "destination", destination)
        .withColumns({"decision": decision, "clean_path": clean_path})
        .drop("destination")
    )


def get_latest_entries(classified: DataFrame) -> DataFrame:
    """Return the latest safe entry for each run and path, with its number of ``versions``."""
    return (
        classified.filter(F.col("clean_path") != "")
        .groupBy("run_id", F.col("clean_path").alias("rel_path"))
        .agg(
            F.max_by(F.struct("entry_no", "kind", "size_bytes"), "entry_no").alias(
                "entry"
            ),
            F.count("*").alias("versions"),
        )
        .select("run_id", "rel_path", "entry.*", "versions")
    )


def compute_unpack_effects(
    classified: DataFrame, runs: DataFrame, repo_files: DataFrame
) -> DataFrame:
    """Return the ``get_latest_entries`` rows with their ``effect`` on the repository's files."""
    entries = get_latest_entries(classified)
    existing = repo_files.select(
        "repo_id", "rel_path", F.lit("updated").alias("effect")
    )
    entries_with_repo = lookup_join(entries, runs.select("run_id", "repo_id"), "run_id")
    return (
        lookup_join(entries_with_repo, existing, ["repo_id", "rel_path"])
        .fillna({"effect": "created"})
        .select(*entries.columns, "effect")
    )


def unsafe_archive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each archive entry is safe to extract and resolve its destination path."""
    classified = classify_entries(Estate(spark, data_dir).table("archive_entries"))
    return classified.select("run_id", "entry_no", "decision", "clean_path")


def restore_workspace_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the safe entries of each returned archive into its run's workspace listing.

    Upserts into ``workspace_listing`` and inserts the unsafe entries into ``skipped_entries``.
    """
    catalog = Estate(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    classified = classify_entries(catalog.balanced("archive_entries"))
    skipped = classified.filter(F.col("decision") != KEPT).drop("clean_path")
    Table(output / "skipped_entries", key=["run_id", "entry_no"]).insert_new(skipped)
    listing = Table(output / "workspace_listing", key=["run_id", "rel_path"])
    unpacked = compute_unpack_effects(
        classified, catalog.table("runs"), catalog.table("repo_files")
    )
    return listing.upsert_changed(unpacked).read()
