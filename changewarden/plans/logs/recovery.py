"""Rebuild the steps of crashed or incompletely recorded runs from their live logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.patterns import extract
from changewarden.functions.redaction import redact_secrets
from changewarden.functions.text import null_if_empty
from changewarden.functions.values import is_true, map_values
from changewarden.operators.joins import lookup_join
from changewarden.operators.sequences import Sequences
from changewarden.plans.logs.events import RAW, attribute, parse_lines
from changewarden.plans.runs.statuses import FAILED, PASSED
from changewarden.plans.secrecy.credentials import with_escaped_variants
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize
from changewarden.storage.tables import Table, resolve_output_folder

# Maps each step marker message to the resulting step status.
MARKERS = {"step.start": "OPEN", "step.done": PASSED, "step failed": FAILED}


def find_incomplete_runs(runs: DataFrame, run_steps: DataFrame) -> DataFrame:
    """Return runs that never ended, or whose step records are missing or have gaps."""
    has_no_gap = F.count_distinct("step_no") >= F.max("step_no")
    step_completeness = run_steps.groupBy("run_id").agg(has_no_gap.alias("is_whole"))
    is_complete = F.col("ended_at").isNotNull() & is_true("is_whole")
    return (
        runs.join(step_completeness, "run_id", "left")
        .filter(~is_complete)
        .drop("is_whole")
    )


def rebuild_steps(runs: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Return one redacted row per run and logged step, numbered by first appearance.

    A step's last marker sets its outcome. The raw lines after any of its markers form its trace.
    """
    is_raw = F.col("log_level") == RAW
    marker_step = F.when(
        ~is_raw & F.col("message").isin(*MARKERS), null_if_empty(attribute("step"))
    )
    duration_digits = extract(attribute("duration_ms"), r"\A\d{1,18}$", 0)
    outcome = F.struct(
        map_values(F.col("message"), MARKERS).alias("status"),
        duration_digits.try_cast("bigint").alias("duration_ms"),
        attribute("error").alias("error"),
    )
    lines = (
        parse_lines(
            lookup_join(log_lines, runs.select("run_id"), "run_id", "left_semi")
        )
        .withColumns({"marked": marker_step, "raw": F.when(is_raw, F.col("line"))})
        .withColumn("outcome", F.when(F.col("marked").isNotNull(), outcome))
        .select("run_id", "line_no", "logged_at", "marked", "outcome", "raw")
    )
    marker_line_no = F.when(F.col("marked").isNotNull(), F.col("line_no"))
    raw_lines = F.collect_list(
        F.when(F.col("raw").isNotNull(), F.struct("line_no", "raw"))
    )
    trace = F.when(
        F.count("raw") > 0, F.array_join(F.sort_array(raw_lines)["raw"], "\n")
    )
    steps = (
        Sequences.numbered(lines, "run_id", "line_no")
        .with_latest_earlier(running=F.col("marked"))
        .withColumn("step_name", F.coalesce("marked", "running"))
        .dropna(subset="step_name")
        .groupBy("run_id", "step_name")
        .agg(
            F.min(marker_line_no).alias("line_no"),
            F.min_by("logged_at", marker_line_no).alias("started_at"),
            F.max_by("outcome", marker_line_no).alias("outcome"),
            trace.alias("trace"),
        )
        .select("*", "outcome.*")
    )
    secrets = runs.select("run_id", with_escaped_variants("secrets").alias("secrets"))
    output_cols = ("step_name", "started_at", "status", "duration_ms", "error", "trace")
    redacted_steps = materialize(
        lookup_join(steps, secrets, "run_id")
        .withColumns(
            {name: redact_secrets(name, "secrets") for name in ("error", "trace")}
        )
        .select("run_id", "line_no", *output_cols)
    )
    numbered = Sequences.numbered(redacted_steps, "run_id", "line_no").with_position(
        "step_no"
    )
    return numbered.select("run_id", F.col("step_no").cast("int"), *output_cols)


def recover_runs_from_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the steps of crashed or incompletely recorded runs and write ``recovered_steps``."""
    catalog = Estate(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    runs = find_incomplete_runs(catalog.table("runs"), catalog.table("run_steps"))
    steps = rebuild_steps(runs, catalog.table("log_lines"))
    return Table(output / "recovered_steps").replace(steps).read()
