"""Build training examples from the pending scripts of runs that reached the ``sync`` step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewarden.functions.patterns import count_matches
from changewarden.functions.text import or_empty
from changewarden.functions.values import coalesce_zero
from changewarden.plans.runs.steps import with_outcomes
from changewarden.plans.scripts.corpus import is_script
from changewarden.plans.scripts.sql_text import strip_comments

# SQL constructs that affect whether a change applies cleanly and how long it takes.
CONSTRUCTS = {
    "statements": ";",
    "new_tables": r"\bCREATE\s+TABLE\b",
    "new_indexes": r"\bCREATE\s+(?:UNIQUE\s+)?INDEX\b",
    "routines": r"\bCREATE\s+(?:OR\s+REPLACE\s+)?(?:FUNCTION|PROCEDURE)\b",
    "foreign_keys": r"\bFOREIGN\s+KEY\b",
    "new_columns": r"\bADD\s+COLUMN\b",
    "required_columns": r"\bADD\s+COLUMN\b(?![^;,]*\bDEFAULT\b)[^;,]*\bNOT\s+NULL\b",
    "inserts": r"\bINSERT\s+INTO\b",
    "updates": r"\bUPDATE\s+\S+\s+SET\b",
    "grants": r"\bGRANT\b",
}
FEATURES = ("scripts", "bytes", *CONSTRUCTS)


def extract_change_features(input_files: DataFrame) -> DataFrame:
    """Compute the count, size and SQL construct counts of each run's pending scripts."""
    construct_counts = (
        count_matches("code", f"(?i){pattern}") for pattern in CONSTRUCTS.values()
    )
    feature_exprs = (F.lit(1), F.octet_length("code"), *construct_counts)
    return (
        input_files.filter(is_script())
        .withColumn("code", strip_comments(or_empty("content")))
        .groupBy("run_id")
        .agg(*(F.sum(expr).alias(name) for name, expr in zip(FEATURES, feature_exprs)))
    )


def with_features(runs: DataFrame, input_files: DataFrame) -> DataFrame:
    """Add the ``features`` of each run's change, all of which are available before it starts."""
    features = F.array(*(F.log1p(coalesce_zero(name)) for name in FEATURES)).alias(
        "features"
    )
    enriched_runs = runs.join(extract_change_features(input_files), "run_id", "left")
    return enriched_runs.select(*runs.columns, features)


def build_sync_examples(
    runs: DataFrame, input_files: DataFrame, run_steps: DataFrame
) -> DataFrame:
    """Return each run's first ``sync`` step with ``status``, ``duration_ms`` and ``features``."""
    first_sync = F.min_by(F.struct("status", "duration_ms"), "step_no")
    syncs = (
        with_outcomes(run_steps.filter(F.col("step_name") == "sync"))
        .groupBy("run_id")
        .agg(first_sync.alias("sync"))
    )
    sync_runs = runs.select("run_id", "repo_id", "developer", "started_at").join(
        syncs, "run_id"
    )
    return with_features(sync_runs.select("*", "sync.*").drop("sync"), input_files)
