"""Parse and validate script names using the ``N0012_TA_DAILY_LEDGER[_RB].sql`` convention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewarden.functions.arrays import first_where
from changewarden.functions.paths import file_name
from changewarden.functions.patterns import extract
from changewarden.functions.text import (
    after_first,
    ascii_upper,
    before_first,
    null_if_empty,
)
from changewarden.functions.values import is_true, coalesce_zero
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import with_pushdown_barrier
from changewarden.plans.repositories.layout import INPUT_FOLDER
from changewarden.plans.scripts.corpus import is_script
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize

# Type codes allowed by the naming convention.
SCRIPT_TYPES = "TA SP FN PA IX SE TS PK FK TY DML GRT USR TBS INS DEL UPD".split()

# Captures the stem: series, number, type and description, without the rollback suffix.
SCRIPT_NAME = r"(?i)^([NU]\d{4}_[A-Z]+_.+?)(?:_RB)?\.sql$"


def with_name_parts(files: DataFrame) -> DataFrame:
    """Add columns parsed from each file name; all are null if it does not match ``SCRIPT_NAME``.

    A script and its rollback share the same ``stem``. ``script_code`` is the series and number.
    """
    name = file_name("rel_path")
    raw_stem = F.col("written_stem")
    stem = F.col("stem")
    return (
        with_pushdown_barrier(files, "written_stem", extract(name, SCRIPT_NAME))
        .withColumn("stem", ascii_upper(null_if_empty(raw_stem)))
        .withColumns(
            {
                "script_code": before_first(stem, "_"),
                "script_type": before_first(after_first(stem, "_"), "_"),
                "description": after_first(after_first(raw_stem, "_"), "_"),
                "is_rollback": F.length(name) - F.length(null_if_empty(raw_stem))
                > len(".sql"),
            }
        )
        .drop(raw_stem)
    )


def parse_script_names(input_files: DataFrame) -> DataFrame:
    """Parse each pending script's name and flag whether it ``conforms`` to the convention."""
    return with_name_parts(input_files.filter(is_script())).select(
        "run_id",
        "rel_path",
        F.substring("script_code", 1, 1).alias("series"),
        F.substring("script_code", 2, 4).cast("int").alias("script_no"),
        "script_type",
        "description",
        "is_rollback",
        is_true(F.col("script_type").isin(SCRIPT_TYPES)).alias("conforms"),
    )


def named_scripts(files: DataFrame) -> DataFrame:
    """Return the scripts whose names match ``SCRIPT_NAME``, with the parsed name columns."""
    return with_name_parts(files.filter(F.col("kind") == "file")).dropna(
        subset="is_rollback"
    )


def _forward_scripts(files: DataFrame) -> DataFrame:
    return named_scripts(files).filter(~F.col("is_rollback"))


def find_number_collisions(
    input_files: DataFrame, runs: DataFrame, repo_files: DataFrame
) -> DataFrame:
    """Find pending scripts sharing a code (e.g. ``N0012``) with released scripts of another stem.

    To avoid a pairwise join, the collision count is the code's released script count minus those
    with the same stem. The first collision is always among the code's first two stems by path.
    """
    code_key = ["repo_id", "script_code"]
    stem_counts = materialize(
        _forward_scripts(repo_files.filter(~F.col("rel_path").startswith(INPUT_FOLDER)))
        .groupBy(*code_key, "stem")
        .agg(F.count("*").alias("stem_holders"), F.min("rel_path").alias("first_path"))
    )
    code_counts = stem_counts.groupBy(*code_key).agg(
        F.sum("stem_holders").alias("code_holders")
    )
    first_stems = (
        stem_counts.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*code_key).orderBy("first_path")),
        )
        .filter(F.col("place") <= 2)
        .groupBy(*code_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("first_path", "stem"))).alias(
                "leaders"
            )
        )
    )
    pending = _forward_scripts(input_files).select(
        "run_id", "rel_path", "script_code", "stem"
    )
    pending = lookup_join(pending, runs.select("run_id", "repo_id"), "run_id", "inner")
    pending = lookup_join(
        pending, code_counts.join(first_stems, code_key), code_key, "inner"
    )
    pending = lookup_join(pending, stem_counts.drop("first_path"), [*code_key, "stem"])
    first_collision = first_where(
        "leaders", lambda candidate: candidate["stem"] != F.col("stem")
    )
    return pending.select(
        "run_id",
        "rel_path",
        "script_code",
        (F.col("code_holders") - coalesce_zero("stem_holders")).alias("rival_count"),
        first_collision["first_path"].alias("first_rival"),
    ).filter(F.col("rival_count") > 0)


def script_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pending script names and validate them against the naming convention."""
    return parse_script_names(Estate(spark, data_dir).balanced("input_files"))


def script_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pending scripts that reuse the number of a different released script."""
    catalog = Estate(spark, data_dir)
    return find_number_collisions(
        *map(catalog.table, ("input_files", "runs", "repo_files"))
    )
