"""Patch a repository's connection properties to use a run's scratch database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.redaction import REDACTED, redact_secrets
from changewarden.functions.text import file_lines, concat_text, or_empty
from changewarden.functions.values import map_values
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import with_pushdown_barrier
from changewarden.plans.repositories.layout import PROPERTIES_FILE
from changewarden.plans.repositories.properties import entry_key, first_value
from changewarden.sources.estate import Estate

PATCHED_KEYS = ("url", "username", "password", "driver")
JDBC_CLASS = "org.postgresql.Driver"

# Shorter passwords can be substrings of ordinary words, so redacting them would garble the audit.
MIN_SCRUBBED_PASSWORD_BYTES = 8


def _build_property_overrides(user: Column, password: Column) -> dict[str, Column]:
    # The build runs inside the container network, where the database is addressed by its alias.
    address = F.when(
        F.col("alias_host") != "", F.concat_ws(":", "alias_host", "alias_port")
    ).otherwise(F.concat_ws(":", "db_host", "db_port"))
    url = concat_text("jdbc:postgresql://", address, "/", F.col("db_name"))
    return dict(zip(PATCHED_KEYS, (url, user, password, F.lit(JDBC_CLASS))))


def _get_properties_files(repo_files: DataFrame) -> DataFrame:
    files = repo_files.filter(F.col("rel_path") == PROPERTIES_FILE)
    return files.select("repo_id", F.col("content").alias("properties")).dropna()


def with_template(repositories: DataFrame) -> DataFrame:
    """Add a format ``template`` built from ``properties`` and the count of ``appended`` keys.

    The file is parsed once per repository, so each run only substitutes the placeholders.
    """
    placeholders = {
        key: f"{key}=%{position}$s"
        for position, key in enumerate(PATCHED_KEYS, start=1)
    }

    def to_template_line(line: Column, index: Column) -> Column:
        key = F.get("keys", index)
        is_patched = key.isin(*PATCHED_KEYS) & (
            F.array_position("keys", key) == index + 1
        )
        escaped_line = F.replace(line, F.lit("%"), F.lit("%%"))
        return F.when(is_patched, map_values(key, placeholders)).otherwise(escaped_line)

    missing_keys = F.array_except(F.lit(list(PATCHED_KEYS)), "keys")
    lines = F.concat(
        F.transform("lines", to_template_line),
        F.transform(missing_keys, lambda k: map_values(k, placeholders)),
    )
    with_lines = repositories.withColumn("lines", file_lines(F.col("properties")))
    with_keys = with_pushdown_barrier(
        with_lines, "keys", F.transform("lines", entry_key)
    )
    return with_keys.select(
        *repositories.columns,
        concat_text(F.array_join(lines, "\n"), "\n").alias("template"),
        F.array_size(missing_keys).alias("appended"),
    )


def render_patched_properties(user: Column, password: Column) -> Column:
    """Render the properties file for a run that has been joined to its ``template``."""
    return F.printf("template", *_build_property_overrides(user, password).values())


def patch_properties(runs: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Return each run's properties file, patched to use the scratch database's admin user."""
    content = render_patched_properties(F.col("db_user"), F.col("db_password"))
    return lookup_join(
        runs, with_template(_get_properties_files(repo_files)), "repo_id", "inner"
    ).select("run_id", content.alias("content"), "appended")


def audit_property_changes(runs: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Return the old and new value of each patched key, with the run's passwords redacted."""
    originals = _get_properties_files(repo_files).select(
        "repo_id",
        *(or_empty(first_value("properties", key)).alias(key) for key in PATCHED_KEYS),
    )
    passwords = F.filter(
        F.array("deploy_password", "db_password"),
        lambda password: F.octet_length(password) >= MIN_SCRUBBED_PASSWORD_BYTES,
    )

    def redact_value(key: str, value: Column) -> Column:
        return (
            F.lit(REDACTED) if key == "password" else redact_secrets(value, "passwords")
        )

    changes = (
        F.struct(
            F.lit(key).alias("prop_key"),
            redact_value(key, F.col(key)).alias("old_value"),
            redact_value(key, value).alias("new_value"),
        )
        for key, value in _build_property_overrides(
            F.col("db_user"), F.col("db_password")
        ).items()
    )
    return (
        lookup_join(runs, originals, "repo_id", "inner")
        .withColumn("passwords", passwords)
        .select("run_id", F.inline(F.array(*changes)))
    )


def properties_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the connection properties for each run, keeping comments, order and other keys."""
    catalog = Estate(spark, data_dir)
    return patch_properties(catalog.table("runs"), catalog.table("repo_files"))


def redacted_property_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the old and new values of each run's overridden properties, with passwords redacted."""
    catalog = Estate(spark, data_dir)
    return audit_property_changes(catalog.table("runs"), catalog.table("repo_files"))
