"""Tokens and passwords used by a run, including those missing from its secrets list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import flat_map, coalesce_empty_array
from changewarden.functions.patterns import extract
from changewarden.functions.redaction import redact_secrets
from changewarden.functions.text import ColumnOrName, trim_control_chars
from changewarden.operators.joins import lookup_join
from changewarden.plans.logs.events import escaped
from changewarden.sources.estate import Estate

_URL_PASSWORD = r"://[^/\s:@]*:([^/\s]+)@"


def with_escaped_variants(secrets: ColumnOrName) -> Column:
    """Return the distinct raw and log-attribute-escaped forms of the secrets."""
    return F.array_distinct(
        flat_map(secrets, lambda secret: F.array(escaped(secret), secret))
    )


def _raw_setting_values(setting: str) -> Column:
    return coalesce_empty_array(
        F.filter("settings", lambda entry: entry.setting == setting)["raw_value"]
    )


def _with_unlisted_credentials(runs: DataFrame, repos: DataFrame) -> DataFrame:
    """Add ``unlisted``, a map from source to the distinct credentials missing from ``secrets``."""
    urls = F.array_append(_raw_setting_values("repo_url"), F.col("origin_url"))
    sources = {
        "token": F.transform(
            _raw_setting_values("token"), lambda token: trim_control_chars(token)
        ),
        "db_password": F.array("db_password"),
        "deploy_password": F.array("deploy_password"),
        "url_password": F.transform(urls, lambda url: extract(url, _URL_PASSWORD)),
    }
    ignored = F.array_append(coalesce_empty_array("secrets"), "")
    values = (
        F.array_except(F.array_compact(creds), ignored) for creds in sources.values()
    )
    unlisted = F.map_from_arrays(F.lit(list(sources)), F.array(*values))
    remotes = repos.select("repo_id", "origin_url")
    return (
        lookup_join(runs, remotes, "repo_id")
        .withColumn("unlisted", unlisted)
        .drop("origin_url")
    )


def get_runs_with_all_secrets(catalog: Estate) -> DataFrame:
    """Return the runs with their unlisted credentials appended to ``secrets``, longest first."""
    credentials = F.array_distinct(F.flatten(F.map_values("unlisted")))
    by_length = F.transform(
        credentials, lambda text: F.struct(-F.length(text), text.alias("text"))
    )
    secrets = F.concat(coalesce_empty_array("secrets"), F.sort_array(by_length)["text"])
    runs = _with_unlisted_credentials(catalog.table("runs"), catalog.table("repos"))
    return runs.withColumn("secrets", secrets).drop("unlisted")


def _count_exposures(
    df: DataFrame, unlisted: DataFrame, id_col: str, text_cols: list[str]
) -> DataFrame:
    """Count the rows that still contain a credential after redaction, per run and source."""
    redacted = F.array(*(redact_secrets(text_col, "secrets") for text_col in text_cols))
    has_leak = F.exists(
        redacted, lambda text: F.exists("sought", lambda cred: text.contains(cred))
    )
    return (
        lookup_join(
            df.select("run_id", id_col, *text_cols), unlisted, "run_id", "inner"
        )
        .filter(has_leak)
        .groupBy("run_id", "source")
        .agg(F.count_distinct(id_col))
    )


def find_unlisted_credentials(
    runs: DataFrame, repos: DataFrame, run_steps: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Return one row per run and source with unlisted credentials, omitting their values."""
    join_keys = ["run_id", "source"]
    unlisted = (
        _with_unlisted_credentials(runs, repos)
        .select(
            "run_id", "secrets", F.explode("unlisted").alias("source", "credentials")
        )
        .withColumn("credential_count", F.array_size("credentials").cast("bigint"))
        .filter("credential_count > 0")
        .withColumn("sought", with_escaped_variants("credentials"))
        .select(*join_keys, "credential_count", "secrets", "sought")
    )
    step_counts = _count_exposures(run_steps, unlisted, "step_no", ["error", "trace"])
    line_counts = _count_exposures(log_lines, unlisted, "line_no", ["line"])
    return (
        unlisted.drop("secrets", "sought")
        .join(step_counts.toDF(*join_keys, "exposed_steps"), join_keys, "left")
        .join(line_counts.toDF(*join_keys, "exposed_lines"), join_keys, "left")
        .fillna(0, ["exposed_steps", "exposed_lines"])
    )


def unlisted_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials missing from each run's secrets and count their exposures."""
    tables = map(
        Estate(spark, data_dir).table, ("runs", "repos", "run_steps", "log_lines")
    )
    return find_unlisted_credentials(*tables)
