"""Cluster failed steps by likely root cause.

Most of a trace is noise unrelated to the failure. A trace with errors is identified by its first
specific error, since later errors cascade from it. Generic headers, which occur with many different
errors and never alone, are skipped. Any other trace is identified by all its non-noise lines, with
noise learned from the output of passed steps. Names and numbers are masked, as are tokens that
still vary between otherwise identical messages, following log template mining (Vaarandi, 2003).
Every stage is an aggregation; traces are never compared pairwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import last_where
from changewarden.functions.patterns import matches, replace_all
from changewarden.functions.redaction import redact_secrets
from changewarden.functions.text import (
    strip_terminal_escapes,
    null_if_empty,
    or_empty,
    sha256,
    trim,
)
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import with_pushdown_barrier
from changewarden.plans.runs.statuses import FAILED, PASSED
from changewarden.plans.runs.steps import with_outcomes
from changewarden.plans.secrecy.credentials import get_runs_with_all_secrets
from changewarden.plans.secrecy.masking import with_secrets
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize
from changewarden.storage.tables import Table, resolve_output_folder

WILDCARD = "<*>"

# A token position is treated as a parameter once it has this many distinct values, provided that
# the message is long enough to be identified without it.
MIN_VARIANTS = 4
MIN_WORDS = 4
# A line printed by this many distinct steps is noise: it does not explain why any of them failed.
NOISE_STEP_THRESHOLD = 3

_ERROR_LINE = r"\b(?:ERROR|FATAL|SEVERE)\b|\wException\b|^(?i:error|fatal):"
_LEVEL_PREFIX = r"^(?:\[(?:ERROR|FATAL|SEVERE)\]|(?i:error|fatal):)\s*"

# URLs and paths, single-quoted names, hashes, and identifiers with an underscore.
_PARAMETER = (
    r"(?<!\S)[^\s/]*+/\S*|\B'[^']*'\B|\b(?=[a-f]*\d)[0-9a-f]{7,}\b|\b[^\W_]*+_\S*"
)
# Preserve exit codes, since they distinguish a killed build from one that could not start.
_NUMBER = r"(?<!code )(?<!\d)\d+"

_STEP_KEY = ["run_id", "step_no"]


def _trace_lines() -> Column:
    return F.transform(
        F.split(strip_terminal_escapes("trace"), "\n"), lambda line: trim(line)
    )


def _signature(cause: Column) -> Column:
    message = F.regexp_replace(
        F.regexp_replace(cause, _LEVEL_PREFIX, ""), '"[^"]*"', '"?"'
    )
    masked = replace_all(replace_all(message, _PARAMETER, WILDCARD), _NUMBER, "#")
    return F.regexp_replace(masked, r"\s+", " ")


def _signature_hash(line: Column) -> Column:
    return F.xxhash64(_signature(line))


def _find_specific_errors(failures: DataFrame) -> DataFrame:
    """Return each failure's first ``error_line`` that is not a generic error header."""
    signature_hashes = F.array_distinct(F.transform("error_lines", _signature_hash))
    lines = (
        with_pushdown_barrier(failures, "shapes", signature_hashes)
        .withColumns(
            {"company": F.xxhash64("shapes"), "is_alone": F.array_size("shapes") == 1}
        )
        .select(
            *_STEP_KEY,
            "company",
            "is_alone",
            F.posexplode("error_lines").alias("place", "line"),
        )
        .withColumn("shape", _signature_hash(F.col("line")))
    )
    is_header = (F.count_distinct("company") >= MIN_VARIANTS) & ~F.bool_or("is_alone")
    generic_headers = (
        lines.groupBy("shape").agg(is_header.alias("is_heading")).filter("is_heading")
    )
    return (
        lookup_join(lines, generic_headers, "shape", "left_anti")
        .groupBy(*_STEP_KEY)
        .agg(F.min_by("line", "place").alias("error_line"))
    )


def _find_informative_lines(failures: DataFrame, passed_steps: DataFrame) -> DataFrame:
    """Build a signature from the non-noise trace lines of each failure with no error line."""
    silent_failures = failures.filter(F.get("error_lines", 0).isNull())
    baseline_steps = lookup_join(
        passed_steps,
        silent_failures.select("step_name").distinct(),
        "step_name",
        "left_semi",
    )

    def explode_trace(steps: DataFrame) -> DataFrame:
        exploded = F.posexplode(_trace_lines()).alias("place", "line")
        lines = steps.select(*_STEP_KEY, "step_name", exploded).filter(
            F.col("line") != ""
        )
        return lines.withColumn("shape", _signature_hash(F.col("line")))

    step_counts = (
        explode_trace(silent_failures)
        .groupBy("shape")
        .agg(F.count_distinct("step_name").alias("steps"))
    )
    noise_hashes = step_counts.filter(F.col("steps") >= NOISE_STEP_THRESHOLD).select(
        "shape"
    )
    noise_hashes = noise_hashes.union(
        explode_trace(baseline_steps).select("shape")
    ).distinct()
    ordered_lines = F.sort_array(F.collect_list(F.struct("place", "line")))["line"]
    return (
        lookup_join(explode_trace(silent_failures), noise_hashes, "shape", "left_anti")
        .groupBy(*_STEP_KEY)
        .agg(
            F.array_join(
                F.array_distinct(F.transform(ordered_lines, _signature)), " "
            ).alias("told")
        )
    )


def extract_failure_signatures(run_steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each failed step with its redacted error and trace and its failure ``signature``."""

    def get_redacted_steps(status: str) -> DataFrame:
        steps = with_outcomes(run_steps).filter(F.col("status") == status)
        redacted_cols = (
            redact_secrets(name, "secrets").alias(name) for name in ("error", "trace")
        )
        return with_secrets(steps, runs).select(*_STEP_KEY, "step_name", *redacted_cols)

    error_lines = F.filter(_trace_lines(), lambda line: matches(line, _ERROR_LINE))
    failures = materialize(
        get_redacted_steps(FAILED).distinct().withColumn("error_lines", error_lines)
    )
    cause = F.coalesce(
        "error_line",
        F.get("error_lines", 0),
        null_if_empty(trim(strip_terminal_escapes("error"))),
        last_where(_trace_lines(), lambda line: line != ""),
        F.lit("(no output)"),
    )
    return (
        failures.join(
            _find_informative_lines(failures, get_redacted_steps(PASSED)),
            _STEP_KEY,
            "left",
        )
        .join(_find_specific_errors(failures), _STEP_KEY, "left")
        .withColumn("signature", F.coalesce("told", _signature(cause)))
        .drop("error_lines", "error_line", "told")
    )


def learn_templates(signatures: DataFrame) -> DataFrame:
    """Map each distinct ``signature`` to a ``cause`` template with wildcards for variable tokens.

    Two signatures differ at only one position if their hashes over all other positions match.
    This context hash is computed by XORing that position's hash out of the combined hash.
    """
    tokens = F.split("signature", " ")
    token_hashes = F.transform(
        tokens, lambda token, position: F.xxhash64(position, token)
    )
    combined_hash = F.aggregate(
        token_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    token_positions = (
        with_pushdown_barrier(signatures.distinct(), "whole", combined_hash)
        .select(
            F.unhex(sha256("signature")).alias("digest"),
            "whole",
            F.array_size(tokens).alias("length"),
            F.posexplode(tokens).alias("place", "word"),
        )
        .withColumn("context", F.col("whole").bitwiseXOR(F.xxhash64("place", "word")))
    )
    is_exit_code = matches("word", r"^\d+$")
    variable_contexts = (
        token_positions.filter((F.col("length") >= MIN_WORDS) & ~is_exit_code)
        .groupBy("context")
        .agg(F.count("*").alias("variants"))
        .filter(F.col("variants") >= MIN_VARIANTS)
    )
    template_token = F.struct(
        "place", F.nvl2("variants", F.lit(WILDCARD), "word").alias("word")
    )
    return (
        lookup_join(token_positions, variable_contexts, "context")
        .groupBy("digest")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(template_token))["word"], " "
            ).alias("cause")
        )
    )


def assign_clusters(failures: DataFrame) -> DataFrame:
    """Add ``cause`` and ``cluster_id`` to the output of ``extract_failure_signatures``."""
    templates = learn_templates(failures.select("signature"))
    return (
        lookup_join(
            failures.withColumn("digest", F.unhex(sha256("signature"))),
            templates,
            "digest",
        )
        .withColumn("cluster_id", F.substring(sha256("cause"), 1, 16))
        .drop("digest")
    )


def summarize_clusters(members: DataFrame) -> DataFrame:
    """Summarize each cluster, using the member closest to the mean trace length as its example."""
    trace_length = F.length(or_empty("trace"))
    cluster_stats = members.groupBy("cluster_id").agg(
        F.count("*").alias("failure_count"),
        F.count_distinct("run_id").alias("run_count"),
        F.avg(trace_length).alias("usual_size"),
    )
    example_cols = (*_STEP_KEY, "step_name", "error", "trace")
    example = F.struct(*(F.col(name).alias(f"example_{name}") for name in example_cols))
    sort_key = F.struct(F.abs(trace_length - F.col("usual_size")), *_STEP_KEY)
    summary_cols = "cluster_id", "cause", "failure_count", "run_count"
    return (
        lookup_join(members, cluster_stats, "cluster_id")
        .groupBy(*summary_cols)
        .agg(F.min_by(example, sort_key).alias("example"))
        .select(*summary_cols, "example.*")
    )


def cluster_failure_traces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster failed steps by likely root cause, with a redacted representative per cluster.

    Writes ``failure_cluster_members``, one row per failed step, and ``failure_clusters``.
    """
    catalog = Estate(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    runs = get_runs_with_all_secrets(catalog)
    failures = materialize(
        extract_failure_signatures(catalog.balanced("run_steps"), runs)
    )
    members = (
        Table(output / "failure_cluster_members")
        .replace(assign_clusters(failures))
        .read()
    )
    return (
        Table(output / "failure_clusters").replace(summarize_clusters(members)).read()
    )
