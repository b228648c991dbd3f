"""Check whether repositories meet the validation prerequisites, regardless of pending changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.text import null_if_empty
from changewarden.plans.repositories.build_file import (
    build_file_problem,
    inject_jdbc_driver,
)
from changewarden.plans.repositories.changelogs import find_rollback_tag
from changewarden.plans.repositories.layout import (
    REQUIREMENTS,
    profile_repositories,
    unmet_requirements,
)
from changewarden.plans.repositories.properties import decide_engine
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder

CHECKS = ("layout", "engine", "pom", "tag")


def check_repositories(repos: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Add each repository's layout flags, rollback ``tag`` and the reason for each failed check."""
    profiles = inject_jdbc_driver(
        decide_engine(profile_repositories(repos, repo_files))
    )
    return find_rollback_tag(profiles, repo_files).select(
        *repos.columns,
        *(f"has_{name}" for name in REQUIREMENTS),
        "tag",
        "pom_state",
        null_if_empty(F.array_join(unmet_requirements(), ",")).alias("layout_problem"),
        F.col("reject_reason").alias("engine_problem"),
        build_file_problem().alias("pom_problem"),
        F.col("error_kind").alias("tag_problem"),
    )


def assess_readiness(
    repos: DataFrame, repo_files: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each repository's pass/fail flags, failure reasons and run statistics."""
    run_stats = runs.groupBy("repo_id").agg(
        F.count("*").alias("run_count"), F.max("started_at").alias("last_run_at")
    )
    problem_columns = [f"{check}_problem" for check in CHECKS]
    return (
        check_repositories(repos, repo_files)
        .join(run_stats, "repo_id", "left")
        .fillna({"run_count": 0})
        .select(
            "repo_id",
            "team",
            *(
                F.col(f"{check}_problem").isNull().alias(f"{check}_ok")
                for check in CHECKS
            ),
            F.coalesce(*problem_columns).isNull().alias("is_ready"),
            "run_count",
            "last_run_at",
            F.struct(
                *(F.col(f"{check}_problem").alias(check) for check in CHECKS)
            ).alias("why"),
        )
    )


def estate_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which repositories are ready for validation, and how many runs the others block.

    Writes ``readiness``, and ``readiness_findings`` with one row per failed check and its cause.
    """
    catalog = Estate(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    assessments = assess_readiness(*map(catalog.table, ("repos", "repo_files", "runs")))
    readiness = Table(output / "readiness").replace(assessments).read()
    findings = readiness.select("repo_id", "team", "run_count", "why.*").unpivot(
        ["repo_id", "team", "run_count"], list(CHECKS), "check", "problem"
    )
    Table(output / "readiness_findings").replace(findings.dropna(subset="problem"))
    return readiness.drop("why")
