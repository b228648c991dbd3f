"""Ingest SQL scripts from repository checkouts into a table."""

from pyspark.sql import DataFrame, SparkSession

from changewarden.functions.paths import file_name
from changewarden.functions.text import size_bytes
from changewarden.plans.scripts.corpus import is_script
from changewarden.sources.trees import scan_trees
from changewarden.storage.tables import Table, resolve_output_folder


def ingest_script_trees(
    spark: SparkSession, tree_root: str, output_dir: str | None = None
) -> DataFrame:
    """Load every SQL script from the checkouts at ``<input>/<repo_id>``, byte for byte.

    Writes the ``scripts`` table. Hidden files are included; links, unreadable files and missing
    directories are skipped. The checkouts are not modified.
    """
    scripts = scan_trees(spark, tree_root, "repo_id", is_script()).select(
        "repo_id",
        "rel_path",
        file_name("rel_path").alias("file_name"),
        size_bytes("content").alias("size_bytes"),
        "content",
    )
    table = Table(resolve_output_folder(spark, output_dir) / "scripts")
    return table.replace(scripts.dropna(subset="content")).read()
