"""Add the JDBC driver dependency to the release plugin in a Maven POM.

The file is edited as plain text, because serializing it with an XML library would reorder and
reformat unrelated sections.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import first_where
from changewarden.functions.patterns import extract_all
from changewarden.functions.values import case_when
from changewarden.operators.rows import with_pushdown_barrier
from changewarden.plans.repositories.layout import read_profiles
from changewarden.sources.estate import Estate

# Maven coordinates of the release plugin, and the XML snippets that add the JDBC driver to it.
PLUGIN_GROUP = "example.dbtools"
PLUGIN_ARTIFACT = "schema-release-plugin"
JDBC_GROUP = "org.postgresql"
JDBC_DEPENDENCY = """\
          <dependency>
            <groupId>org.postgresql</groupId>
            <artifactId>postgresql</artifactId>
            <version>42.7.4</version>
          </dependency>
        """
JDBC_DEPENDENCY_LIST = (
    f"        <dependencies>\n{JDBC_DEPENDENCY}</dependencies>\n        "
)

UNBUILDABLE_STATES = ("no_pom", "malformed")


def _insert_in_plugin(text: str, before: str) -> Column:
    position = F.position("plugin", "pom") + F.instr("plugin", before) - 1
    return F.overlay("pom", F.lit(text), position, 0)


def inject_jdbc_driver(profiles: DataFrame) -> DataFrame:
    """Inject the JDBC driver into each ``pom`` and record the outcome in ``pom_state``."""
    # If one block is unclosed, so are all later ones, so the second regex branch skips the rest.
    release_plugin = first_where(
        extract_all("pom", r"(?s)(<plugin>.*?</plugin>)|<plugin>.*"),
        lambda block: block.contains(PLUGIN_GROUP) & block.contains(PLUGIN_ARTIFACT),
    )
    pom, plugin = F.col("pom"), F.col("plugin")
    has_dependencies = plugin.contains("<dependencies>")
    state = case_when(
        [
            (pom.isNull(), "no_pom"),
            (plugin.isNull(), "no_plugin"),
            (plugin.contains(JDBC_GROUP), "present"),
            (has_dependencies & ~plugin.contains("</dependencies>"), "malformed"),
        ],
        otherwise="injected",
    )
    patched_pom = case_when(
        [
            (state != "injected", pom),
            (
                has_dependencies,
                _insert_in_plugin(JDBC_DEPENDENCY, before="</dependencies>"),
            ),
        ],
        otherwise=_insert_in_plugin(JDBC_DEPENDENCY_LIST, before="</plugin>"),
    )
    return (
        with_pushdown_barrier(profiles, "plugin", release_plugin)
        .withColumns({"pom_state": state, "pom": patched_pom})
        .drop("plugin")
    )


def build_file_problem() -> Column:
    """Return ``pom_state`` if it prevents a build, otherwise null."""
    return F.when(F.col("pom_state").isin(*UNBUILDABLE_STATES), F.col("pom_state"))


def pom_driver_inject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the JDBC driver to each POM's release plugin, leaving the rest of the file unchanged."""
    patched_profiles = inject_jdbc_driver(read_profiles(Estate(spark, data_dir)))
    return patched_profiles.select(
        "repo_id", "pom_state", F.col("pom").alias("content")
    )
