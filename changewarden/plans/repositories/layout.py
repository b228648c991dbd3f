"""Check for the files and folders that a repository requires before it can be validated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import matching_condition_names
from changewarden.functions.paths import file_name, has_extension
from changewarden.functions.text import concat_text
from changewarden.functions.values import map_values
from changewarden.sources.estate import Estate

# Standard paths, relative to the repository root.
BUILD_FILE = "pom.xml"
DATABASE_FOLDER = "src/main/resources/db/"
PROPERTIES_FILE = "src/main/resources/db/liquibase.properties"
MASTER_FOLDER = "src/main/resources/db/schema/master-changelog"
RULESET_FILE = "src/main/resources/Validator/RulesContracts/validation-rules.yaml"
INPUT_FOLDER = "src/main/resources/SQLInput/"

REQUIREMENTS = {
    "properties": PROPERTIES_FILE,
    "ruleset": RULESET_FILE,
    "master_dir": MASTER_FOLDER,
}


def profile_repositories(repos: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Profile each repository's standard paths in a single pass over all files.

    Adds a ``has_<requirement>`` flag per requirement; the file contents ``properties``, ``pom``
    and ``master_content``; and ``master_path``, the first by name of the ``candidate_count`` XML
    files in the master folder. Every repository check is an expression over this row.
    """
    path = F.col("rel_path")
    is_folder = F.col("kind") == "dir"
    # Most folders have no row of their own and must be inferred from the paths under them.
    implies_master_dir = path.startswith(f"{MASTER_FOLDER}/") | (
        (path == MASTER_FOLDER) & is_folder
    )
    is_in_master_dir = path == concat_text(MASTER_FOLDER, "/", file_name(path))
    candidate = F.when(is_in_master_dir & has_extension(path, "xml") & ~is_folder, path)
    is_standard = path.isin(
        BUILD_FILE, PROPERTIES_FILE, RULESET_FILE
    ) | path.startswith(MASTER_FOLDER)
    profiles = (
        repo_files.filter(is_standard)
        .groupBy("repo_id")
        .agg(
            F.bool_or(path == PROPERTIES_FILE).alias("has_properties"),
            F.bool_or(path == RULESET_FILE).alias("has_ruleset"),
            F.bool_or(implies_master_dir).alias("has_master_dir"),
            F.max(F.when(path == PROPERTIES_FILE, F.col("content"))).alias(
                "properties"
            ),
            F.max(F.when(path == BUILD_FILE, F.col("content"))).alias("pom"),
            F.min_by("content", candidate).alias("master_content"),
            F.min(candidate).alias("master_path"),
            F.count(candidate).alias("candidate_count"),
        )
    )
    defaults = {f"has_{name}": False for name in REQUIREMENTS} | {"candidate_count": 0}
    return repos.join(profiles, "repo_id", "left").fillna(defaults)


def read_profiles(catalog: Estate) -> DataFrame:
    """Run ``profile_repositories`` on all repositories in the catalog."""
    return profile_repositories(catalog.table("repos"), catalog.table("repo_files"))


def unmet_requirements() -> Column:
    """Return the names of the requirements that a repository's profile does not meet."""
    return matching_condition_names(
        {name: ~F.col(f"has_{name}") for name in REQUIREMENTS}
    )


def missing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required files and folders missing from each repository."""
    return (
        read_profiles(Estate(spark, data_dir))
        .select("repo_id", F.explode(unmet_requirements()).alias("requirement"))
        .withColumn("required_path", map_values(F.col("requirement"), REQUIREMENTS))
    )
