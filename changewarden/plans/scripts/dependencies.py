"""Derive the create and drop order of a repository's tables from their foreign keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.patterns import extract, extract_all, matches
from changewarden.functions.values import coalesce_zero
from changewarden.operators.graphs import MAX_IN_TASK_ROWS, dependency_levels
from changewarden.operators.joins import lookup_join
from changewarden.plans.scripts.corpus import readable_scripts
from changewarden.plans.scripts.sql_text import statements, strip_quotes
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize

# These patterns capture a statement's DDL command, its target table and each referenced table.
TARGET_TABLE = r'(?i)\b(CREATE|ALTER)\s+TABLE\s+(?:IF\s+(?:NOT\s+)?EXISTS\s+)?(?:ONLY\s+)?([\w."]+)'
REFERENCED_TABLE = r'(?i)\bREFERENCES\s+([\w."]+)'

_TABLE_KEY = ["repo_id", "node"]


def _normalize_name(name: Column) -> Column:
    return F.lower(strip_quotes(name))


def _tables_and_foreign_keys(repo_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed_ddl = materialize(
        readable_scripts(repo_files)
        .select("repo_id", F.explode(statements("content")).alias("statement"))
        .filter(matches("statement", TARGET_TABLE))
        .select(
            "repo_id",
            _normalize_name(extract("statement", TARGET_TABLE, 2)).alias("node"),
            (F.upper(extract("statement", TARGET_TABLE, 1)) == "CREATE").alias(
                "creates"
            ),
            F.transform(
                extract_all("statement", REFERENCED_TABLE), _normalize_name
            ).alias("parents"),
        )
    )
    tables = parsed_ddl.filter("creates").select(*_TABLE_KEY).distinct()
    foreign_keys = parsed_ddl.select(*_TABLE_KEY, F.explode("parents").alias("target"))
    foreign_keys = foreign_keys.filter(F.col("node") != F.col("target")).distinct()
    foreign_keys = lookup_join(foreign_keys, tables, _TABLE_KEY, "left_semi")
    parents = tables.withColumnRenamed("node", "target")
    return tables, materialize(
        lookup_join(foreign_keys, parents, parents.columns, "left_semi")
    )


def rank_tables(
    repo_files: DataFrame, in_task_rows: int = MAX_IN_TASK_ROWS
) -> DataFrame:
    """Return each created table's parent count and level (null in or downstream of a cycle)."""
    tables, foreign_keys = _tables_and_foreign_keys(repo_files)
    return (
        tables.join(foreign_keys.groupBy(*_TABLE_KEY).count(), _TABLE_KEY, "left")
        .join(dependency_levels(tables, foreign_keys, in_task_rows), _TABLE_KEY, "left")
        .select(
            "repo_id",
            F.col("node").alias("table_name"),
            coalesce_zero("count").alias("parent_count"),
            F.col("level").alias("dep_level"),
        )
    )


def table_dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each repository's tables in topological order, parents first, and detect cycles."""
    return rank_tables(Estate(spark, data_dir).balanced("repo_files"))
