"""Prepare the input for script lint rules: *texts*, or rows of ``text_id`` and ``content``.

Retried runs mostly resubmit the same scripts, so expensive checks run on deduplicated content and
their findings are joined back to the scripts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewarden.functions.text import sha256
from changewarden.operators.joins import lookup_join
from changewarden.plans.scripts.corpus import is_script, readable_scripts
from changewarden.storage.scratch import materialize


def _content_id() -> Column:
    return F.unhex(sha256("content")).alias("text_id")


def deduplicate_texts(input_files: DataFrame) -> DataFrame:
    """Deduplicate readable pending scripts by content hash and materialize the result."""
    texts = readable_scripts(input_files).select(_content_id(), "content")
    return materialize(texts.dropDuplicates(["text_id"]))


def submissions(input_files: DataFrame) -> DataFrame:
    """Return pending scripts with their join key to ``deduplicate_texts`` (null if unreadable)."""
    return input_files.filter(is_script()).select("run_id", "rel_path", _content_id())


def join_findings_to_scripts(findings: DataFrame, scripts: DataFrame) -> DataFrame:
    """Join findings for deduplicated texts back to every matching row of ``submissions``."""
    return lookup_join(scripts, findings, "text_id", "inner").drop("text_id")


def check_without_shuffle(
    input_files: DataFrame, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a check on every script without deduplicating, for checks cheaper than a shuffle."""
    script_key = F.struct("run_id", "rel_path").alias("text_id")
    findings = check(readable_scripts(input_files).select(script_key, "content"))
    return findings.select("text_id.*", "*").drop("text_id")
