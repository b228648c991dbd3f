"""Transport detection and credential redaction for repository URLs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.redaction import redact_userinfo
from changewarden.functions.text import trim
from changewarden.functions.values import is_true
from changewarden.sources.estate import Estate

# Placeholder used in logged commands for URLs whose format is not known to be safe.
REDACTED_URL = "(redacted-url)"


def is_ssh(url: Column) -> Column:
    """Check whether a URL has the form ``ssh://...`` or ``user@host:path``; false for null."""
    is_scp_style = ~url.contains("://") & url.rlike(r"\A(?![/.])[^:@]*+@[^:]*+:")
    return is_true(url.startswith("ssh://") | is_scp_style)


def origin_url() -> Column:
    """Return a repository's remote URL, trimmed of the whitespace in git's output."""
    return trim("origin_url")


def url_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each repository as using SSH or requiring an access token."""
    uses_ssh = is_ssh(origin_url())
    repos = Estate(spark, data_dir).table("repos")
    return repos.select(
        "repo_id", uses_ssh.alias("is_ssh"), (~uses_ssh).alias("needs_token")
    )


def redact_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL as it appears in traces and logged commands, and flag exposed credentials."""
    url = origin_url()
    is_logged = url.startswith("http://") | url.startswith("https://") | is_ssh(url)
    repos = Estate(spark, data_dir).table("repos")
    return repos.select(
        "repo_id",
        redact_userinfo(url).alias("trace_url"),
        F.when(~is_logged, REDACTED_URL).otherwise(url).alias("command_url"),
        is_true(is_logged & (redact_userinfo(url) != url)).alias("shows_userinfo"),
    )
