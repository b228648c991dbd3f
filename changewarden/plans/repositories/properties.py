"""Parse properties files and detect the database engine from the connection properties."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import let
from changewarden.functions.paths import has_extension
from changewarden.functions.patterns import extract_all
from changewarden.functions.text import (
    ColumnOrName,
    after_first,
    before_first,
    file_lines,
    trim,
)
from changewarden.functions.values import case_when
from changewarden.operators.rows import explode_numbered
from changewarden.plans.repositories.layout import read_profiles
from changewarden.sources.estate import Estate

# Substrings that identify the engine in a lowercased URL or driver class; the first match wins.
URL_MARKERS = {
    "jdbc:postgresql": "postgres",
    "jdbc:oracle": "oracle",
    "jdbc:snowflake": "snowflake",
    "snowflakecomputing.com": "snowflake",
}
DRIVER_MARKERS = {
    "postgresql": "postgres",
    "oracle": "oracle",
    "snowflake": "snowflake",
}


def entry_key(line: Column) -> Column:
    """Return the key of a ``key=value`` line, or null for comments and all other lines."""
    key = trim(before_first(line, "="))
    return F.when(line.contains("=") & ~F.left(key, F.lit(1)).isin("#", "!"), key)


def entry_value(line: Column) -> Column:
    """Return the value of a ``key=value`` line."""
    return trim(after_first(line, "="))


def _extract_values(content: ColumnOrName, key: str) -> Column:
    whitespace = r"[^\P{IsWhite_Space}\n]*+"
    return extract_all(content, rf"(?m)^{whitespace}{re.escape(key)}{whitespace}=(.*)")


def first_value(content: ColumnOrName, key: str) -> Column:
    """Return the value of a key's first entry in a file, which is the one a patch rewrites."""
    return trim(F.get(_extract_values(content, key), 0))


def last_value(content: ColumnOrName, key: str) -> Column:
    """Return the value of a key's last entry, which takes effect when the file is loaded."""
    return trim(F.try_element_at(_extract_values(content, key), F.lit(-1)))


def split_properties(repo_files: DataFrame) -> DataFrame:
    """Explode each properties file into numbered lines and extract the key of each entry."""
    files = repo_files.filter(
        (F.col("kind") == "file") & has_extension("rel_path", "properties")
    )
    key = entry_key(F.col("raw_line"))
    return explode_numbered(
        files, file_lines(F.col("content")), "line_no", "raw_line"
    ).select(
        "repo_id",
        "rel_path",
        "line_no",
        "raw_line",
        key.isNotNull().alias("is_entry"),
        key.alias("prop_key"),
    )


def compare_first_and_last_values(lines: DataFrame) -> DataFrame:
    """Compare each key's first and last value per file, given the ``split_properties`` output."""
    value = entry_value(F.col("raw_line"))
    return (
        lines.filter("is_entry")
        .groupBy("repo_id", "rel_path", "prop_key")
        .agg(
            F.min_by(value, "line_no").alias("value_first"),
            F.max_by(value, "line_no").alias("value_last"),
            F.count("*").alias("entry_count"),
        )
        .withColumn("is_conflict", F.col("value_first") != F.col("value_last"))
    )


def _detect_engine(key: str, markers: dict[str, str]) -> Column:
    def match_engine(value: Column) -> Column:
        cases = [(value.contains(marker), engine) for marker, engine in markers.items()]
        return case_when(cases, otherwise="unknown")

    return let(F.lower(last_value("properties", key)), match_engine)


def decide_engine(profiles: DataFrame) -> DataFrame:
    """Add the ``url_engine`` and ``driver_engine`` of each repository, and any ``reject_reason``.

    A repository is accepted only if at least one is PostgreSQL and neither is Oracle or Snowflake.
    """
    url = F.col("url_engine")
    driver = F.col("driver_engine")
    reject_reason = case_when(
        [
            (F.col("properties").isNull(), "no_properties"),
            ((url == "oracle") & (driver == "postgres"), "ambiguous"),
            (F.lit("snowflake").isin(url, driver), "snowflake"),
            (F.lit("oracle").isin(url, driver), "oracle"),
            (~F.lit("postgres").isin(url, driver), "unknown"),
        ]
    )
    engines = {
        "url_engine": _detect_engine("url", URL_MARKERS),
        "driver_engine": _detect_engine("driver", DRIVER_MARKERS),
    }
    return profiles.withColumns(engines).withColumn("reject_reason", reject_reason)


def property_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split properties files into numbered lines and distinguish entries from comments."""
    return split_properties(Estate(spark, data_dir).table("repo_files"))


def property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's first and last value, and flag keys where they conflict."""
    return compare_first_and_last_values(property_lines(spark, data_dir))


def engine_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each repository unambiguously targets PostgreSQL, or why it is rejected."""
    return decide_engine(read_profiles(Estate(spark, data_dir))).select(
        "repo_id",
        "url_engine",
        "driver_engine",
        F.col("reject_reason").isNull().alias("accepted"),
        "reject_reason",
    )
