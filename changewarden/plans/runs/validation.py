"""Main validation job: compute a verdict for each run's pending change from all its evidence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.times import utc_date
from changewarden.functions.values import case_when, is_true
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import with_pushdown_barrier, explode_numbered
from changewarden.plans.repositories.readiness import check_repositories
from changewarden.plans.rule_reports.gate import (
    ACCEPTED,
    gate_outcome,
    evaluate_reports,
)
from changewarden.plans.runs.statuses import (
    FAILED,
    INPUT_CHECK,
    PASSED,
    USAGE_ERROR,
    exit_code,
)
from changewarden.plans.runs.steps import with_outcomes
from changewarden.plans.runs.verdicts import with_verdicts
from changewarden.plans.scripts.corpus import with_input_counts
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder

INPUT_TABLES = (
    "runs",
    "repos",
    "repo_files",
    "input_files",
    "rule_reports",
    "run_steps",
)
_BUILD_STEPS = ("sync", "rollback")


def _build_failure_reason(step: str) -> Column:
    passed = F.col(f"{step}_passed")
    return F.when(passed.isNull(), "not_recorded").when(~passed, "not_passed")


def _check_failure_reasons() -> dict[str, Column]:
    """Map each check, in execution order, to its failure reason (null if it passes)."""
    outcome = gate_outcome(is_true("has_ruleset"), F.col("outcome"))
    return {
        INPUT_CHECK: F.when(F.col("script_count") == 0, "no_pending_scripts"),
        "clone": case_when(
            [
                (F.col("has_properties").isNull(), "unknown_repository"),
                (~F.col("has_properties"), "no_properties"),
                (~F.col("has_master_dir"), "no_master_dir"),
            ]
        ),
        "engine-guard": F.col("engine_problem"),
        "overlay": F.when(F.col("unreadable_count") > 0, "unreadable_script"),
        "pom-driver-inject": F.col("pom_problem"),
        "pre-sync-validate": F.when(outcome != ACCEPTED, outcome),
        "sync": _build_failure_reason("sync"),
        "first-tag": F.col("tag_problem"),
        "rollback": _build_failure_reason("rollback"),
    }


def _report_outcomes(rule_reports: DataFrame) -> DataFrame:
    """Return one outcome per run. If reports conflict, ``max`` ranks ``accepted`` lowest."""
    max_exprs = (F.max(name).alias(name) for name in ("outcome", "report_status"))
    return evaluate_reports(rule_reports).groupBy("run_id").agg(*max_exprs)


def _build_results(run_steps: DataFrame) -> DataFrame:
    name = F.col("step_name")
    duration = F.col("duration_ms")
    passed = F.col("status") == PASSED
    return (
        with_outcomes(run_steps.filter(name.isin(*_BUILD_STEPS)))
        .select("run_id", "step_no", name, "status", duration)
        .distinct()
        .groupBy("run_id")
        .agg(
            *(
                F.every(F.when(name == s, passed)).alias(f"{s}_passed")
                for s in _BUILD_STEPS
            ),
            *(
                F.sum(F.when(name == s, duration)).alias(f"{s}_ms")
                for s in _BUILD_STEPS
            ),
        )
    )


def gather_evidence(
    runs: DataFrame,
    repos: DataFrame,
    repo_files: DataFrame,
    input_files: DataFrame,
    rule_reports: DataFrame,
    run_steps: DataFrame,
) -> DataFrame:
    """Join each run's evidence and add ``stop``: the first failing check and its reason.

    Each repository is checked once, regardless of its run count. All evidence is aggregated to one
    narrow row per run or repository before it is joined.
    """
    evidence = (
        with_input_counts(
            runs.select("run_id", "repo_id", "started_at", "db_user"), input_files
        )
        .join(_report_outcomes(rule_reports), "run_id", "left")
        .join(_build_results(run_steps), "run_id", "left")
    )
    evidence = lookup_join(evidence, check_repositories(repos, repo_files), "repo_id")
    first_failure = case_when(
        (
            reason.isNotNull(),
            F.struct(F.lit(step).alias("step"), reason.alias("reason")),
        )
        for step, reason in _check_failure_reasons().items()
    )
    return with_pushdown_barrier(evidence, "stop", first_failure)


def compute_verdicts(evidence: DataFrame) -> DataFrame:
    """Compute one verdict per row of ``gather_evidence``. The output contains no free text."""
    stop_step = F.col("stop.step")
    status = case_when(
        [(stop_step.isNull(), PASSED), (stop_step == INPUT_CHECK, USAGE_ERROR)], FAILED
    )
    return evidence.select(
        "run_id",
        "repo_id",
        status.alias("status"),
        exit_code(status).alias("exit_code"),
        stop_step.alias("stop_step"),
        "script_count",
        F.when(stop_step.isNull() | (stop_step == "rollback"), F.col("tag")).alias(
            "rollback_tag"
        ),
        F.col("stop.reason").alias("stop_reason"),
        utc_date("started_at").alias("run_date"),
    )


def list_checks(verdicts: DataFrame) -> DataFrame:
    """Explode the output of ``compute_verdicts`` into one row per run and check reached."""
    steps = F.lit(list(_check_failure_reasons()))
    reached_count = F.coalesce(
        F.array_position(steps, F.col("stop_step")), F.array_size(steps)
    )
    failed = F.col("step_name") == F.col("stop_step")
    return explode_numbered(
        verdicts, F.slice(steps, 1, reached_count.cast("int")), "check_no", "step_name"
    ).select(
        "run_id",
        "check_no",
        "step_name",
        F.when(failed, FAILED).otherwise(PASSED).alias("status"),
        F.when(failed, F.col("stop_reason")).alias("reason"),
        "run_date",
    )


def read_evidence(catalog: Estate) -> dict[str, DataFrame]:
    """Read the input tables for ``gather_evidence``, keyed by name."""
    tables = {name: catalog.table(name) for name in INPUT_TABLES}
    return tables | {"rule_reports": catalog.balanced("rule_reports")}


def validate_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each run's pending change using its repository, rule report and build results.

    Writes ``verdicts``, partitioned by run start date, and ``checks``, which holds each run's
    checks up to and including the first failure. Missing evidence never results in a pass.
    """
    catalog = Estate(spark, data_dir)
    catalog.require(*INPUT_TABLES)
    output = resolve_output_folder(spark, output_dir)
    table = Table(output / "verdicts", partition_by=["run_date"])
    verdicts = table.replace(
        compute_verdicts(gather_evidence(**read_evidence(catalog)))
    ).read()
    Table(output / "checks").replace(list_checks(verdicts))
    return verdicts.drop("stop_reason", "run_date")


def outdated_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that recorded a pass but fail validation against the current evidence."""
    tables = read_evidence(Estate(spark, data_dir))
    passed = with_verdicts(tables["runs"], tables["run_steps"]).filter(
        F.col("status") == PASSED
    )
    verdicts = compute_verdicts(gather_evidence(**tables | {"runs": passed}))
    return verdicts.filter(F.col("status") != PASSED).select(
        "run_id", "repo_id", "stop_step"
    )
