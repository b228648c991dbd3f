"""Static checks that a pending change can be rolled back, run before any database is started."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.patterns import extract, extract_all
from changewarden.functions.text import after_first, before_first
from changewarden.functions.values import case_when, is_true
from changewarden.operators.joins import lookup_join
from changewarden.plans.scripts.names import named_scripts
from changewarden.plans.scripts.sql_text import unqualified_name, strip_comments
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize

# Patterns for CREATE and DROP statements; each captures the object type and name.
_OBJECT_TYPES = "(TABLE|INDEX|SEQUENCE|TYPE|FUNCTION|PROCEDURE)"
CREATES_OBJECT = rf'(?i)\bCREATE\s+(?:OR\s+REPLACE\s+|UNIQUE\s+)?{_OBJECT_TYPES}\s+(?:IF\s+NOT\s+EXISTS\s+)?([\w."]+)'
DROPS_OBJECT = rf'(?i)\bDROP\s+{_OBJECT_TYPES}\s+(?:IF\s+EXISTS\s+)?([\w."]+)'


def pair_rollbacks(input_files: DataFrame) -> DataFrame:
    """Count each run's forward and rollback scripts by stem."""
    pairing = case_when(
        [
            (F.col("rollback_count") == 0, "no_rollback"),
            (F.col("forward_count") == 0, "no_forward"),
        ],
        otherwise="paired",
    )
    return (
        named_scripts(input_files)
        .groupBy("run_id", "stem")
        .agg(
            F.count_if(~F.col("is_rollback")).alias("forward_count"),
            F.count_if("is_rollback").alias("rollback_count"),
        )
        .withColumn("pairing", pairing)
    )


def _extract_objects(sql: Column, pattern: str) -> Column:
    """Extract the distinct objects matching ``pattern``, each formatted as ``<TYPE> <name>``."""

    def format_object(statement: Column) -> Column:
        object_type, name = (extract(statement, pattern, group) for group in (1, 2))
        return F.concat_ws(" ", F.upper(object_type), F.lower(unqualified_name(name)))

    return F.array_distinct(F.transform(extract_all(sql, pattern, 0), format_object))


def find_undropped_objects(input_files: DataFrame) -> DataFrame:
    """Find objects created by a forward script but not dropped by any of its rollback scripts."""
    sql = strip_comments("content")
    is_rollback = F.col("is_rollback")
    objects = case_when(
        [(is_rollback, _extract_objects(sql, DROPS_OBJECT))],
        otherwise=_extract_objects(sql, CREATES_OBJECT),
    )
    object_refs = materialize(
        named_scripts(input_files).select(
            "run_id",
            "rel_path",
            "stem",
            is_rollback,
            F.explode_outer(objects).alias("object"),
        )
    )
    created = object_refs.filter(~is_rollback & F.col("object").isNotNull())
    dropped = (
        object_refs.filter(is_rollback).select("run_id", "stem", "object").distinct()
    )
    rollback_stems = dropped.select(
        "run_id", "stem", F.lit(True).alias("has_partner")
    ).distinct()
    undropped = lookup_join(created, dropped, dropped.columns, "left_anti")
    return lookup_join(undropped, rollback_stems, ["run_id", "stem"]).select(
        "run_id",
        "rel_path",
        before_first("object", " ").alias("object_kind"),
        after_first("object", " ").alias("object_name"),
        is_true("has_partner").alias("has_partner"),
    )


def rollback_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pending scripts with their rollback scripts and flag any that are unmatched."""
    return pair_rollbacks(Estate(spark, data_dir).table("input_files"))


def rollback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects that a pending script creates but its rollback script does not drop."""
    return find_undropped_objects(Estate(spark, data_dir).balanced("input_files"))
