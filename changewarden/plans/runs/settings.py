"""Sanitize run settings and resolve them by configuration layer precedence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import last_where
from changewarden.functions.redaction import MASK, redact_userinfo
from changewarden.functions.text import (
    strip_terminal_escapes,
    null_if_empty,
    or_empty,
    trim_control_chars,
)
from changewarden.functions.values import case_when
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import explode_numbered
from changewarden.plans.branches.base_branch import choose_base_branch
from changewarden.plans.repositories.remotes import is_ssh, origin_url
from changewarden.plans.runs.statuses import EXIT_CODES, USAGE_ERROR
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder

DEFAULT_IMAGE = "registry.example/postgres:17"


def _clean_value(raw_value: Column) -> Column:
    return trim_control_chars(strip_terminal_escapes(raw_value))


def clean_settings(runs: DataFrame) -> DataFrame:
    """Strip terminal escapes from each setting and trim it. Tokens are only trimmed and masked."""
    raw = or_empty("given.raw_value")
    is_token = F.col("given.setting") == "token"
    clean = F.when(is_token, trim_control_chars(raw)).otherwise(_clean_value(raw))
    return explode_numbered(runs, "settings", "setting_no", "given").select(
        "run_id",
        "setting_no",
        "given.setting",
        F.when(is_token, MASK).otherwise(clean).alias("clean_value"),
        F.length(clean).alias("clean_length"),
        (clean != raw).alias("changed"),
    )


def _raw_setting(setting: str, layer: str) -> Column:
    entry = last_where(
        "settings", lambda s: (s["setting"] == setting) & (s["layer"] == layer)
    )
    return entry["raw_value"]


def _candidate_value(setting: str, layer: str) -> Column:
    return null_if_empty(_clean_value(_raw_setting(setting, layer)))


def resolve_settings(
    runs: DataFrame, repos: DataFrame, git_commits: DataFrame
) -> DataFrame:
    """Resolve each run's settings and report the first unset required setting in ``missing``.

    Precedence, highest first: flags, values from git or the environment, then prompt input.
    """
    runs_without_branch = runs.filter(_candidate_value("base_branch", "flag").isNull())
    detected_branches = choose_base_branch(runs_without_branch, git_commits).select(
        "run_id", "base_branch"
    )
    remotes = repos.select("repo_id", null_if_empty(origin_url()).alias("origin_url"))
    resolved = lookup_join(
        runs.join(detected_branches, "run_id", "left"), remotes, "repo_id"
    ).select(
        "run_id",
        *(
            F.coalesce(
                _candidate_value(name, "flag"),
                git_column,
                _candidate_value(name, "prompt"),
            ).alias(name)
            for name, git_column in {
                "repo_url": "origin_url",
                "base_branch": "base_branch",
            }.items()
        ),
        F.coalesce(
            _candidate_value("image", "flag"), _candidate_value("image", "env")
        ).alias("image"),
        F.when(_raw_setting("token", "env") != "", "env")
        .when(trim_control_chars(_raw_setting("token", "prompt")) != "", "prompt")
        .alias("token_offer"),
    )
    url = F.col("repo_url")
    needs_token = url.isNotNull() & ~is_ssh(url)
    token_source = F.when(needs_token, F.col("token_offer"))
    missing_setting = case_when(
        [
            (url.isNull(), "repo_url"),
            (F.col("base_branch").isNull(), "base_branch"),
            (needs_token & token_source.isNull(), "token"),
        ]
    )
    return resolved.fillna({"image": DEFAULT_IMAGE}).select(
        "run_id",
        redact_userinfo(url).alias("repo_url"),
        "base_branch",
        "image",
        token_source.alias("token_source"),
        F.when(token_source.isNotNull(), MASK).alias("token"),
        missing_setting.alias("missing"),
    )


def strip_control_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip escape sequences, padding and control characters from user-entered settings."""
    return clean_settings(Estate(spark, data_dir).table("runs"))


def resolve_run_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each run's URL, base branch, image and token source, and report missing settings.

    Writes ``run_settings``, and ``settings_usage_errors`` for runs that cannot start. Token
    values are never written.
    """
    catalog = Estate(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    resolved = resolve_settings(*map(catalog.table, ("runs", "repos", "git_commits")))
    settings = Table(output / "run_settings").replace(resolved).read()
    usage_errors = settings.dropna(subset="missing").select(
        "run_id",
        "missing",
        F.lit(USAGE_ERROR).alias("status"),
        F.lit(EXIT_CODES[USAGE_ERROR]).alias("exit_code"),
    )
    Table(output / "settings_usage_errors").replace(usage_errors)
    return settings
