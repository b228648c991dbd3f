"""Collect evidence from each run's passed checks so that its verdict can be audited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.redaction import redact_userinfo
from changewarden.functions.text import or_empty
from changewarden.operators.joins import lookup_join
from changewarden.plans.repositories.remotes import origin_url
from changewarden.plans.runs.statuses import INPUT_CHECK
from changewarden.plans.runs.validation import gather_evidence, read_evidence
from changewarden.plans.workspaces.provisioning import database_needs
from changewarden.sources.estate import Estate


def list_check_evidence(evidence: DataFrame, db_requirements: DataFrame) -> DataFrame:
    """Return one row per fact for the checks that passed before each run stopped.

    Takes the outputs of ``gather_evidence`` and ``database_needs``.
    """
    has_schema = F.col("deploy_user").isNotNull()
    facts = [
        (INPUT_CHECK, "script_count", F.col("script_count")),
        ("clone", "repo_url", or_empty(redact_userinfo(origin_url()))),
        ("clone", "base_branch", or_empty("base_branch")),
        ("engine-guard", "engine", F.lit("postgres")),
        ("overlay", "deploy_user", F.coalesce("deploy_user", "db_user")),
        (
            "overlay",
            "role_count",
            F.when(has_schema, F.array_size("roles")).otherwise(0),
        ),
        ("pom-driver-inject", "pom_state", F.col("pom_state")),
        ("pre-sync-validate", "report_status", F.col("report_status")),
        ("sync", "duration_ms", F.col("sync_ms")),
        ("first-tag", "tag", F.col("tag")),
        ("rollback", "duration_ms", F.col("rollback_ms")),
    ]
    checks, names, values = zip(*facts)
    fact_structs = F.arrays_zip(
        F.lit(list(checks)),
        F.lit(list(names)),
        F.array(*(v.cast("string") for v in values)),
    )
    passed_fact_count = (
        F.array_position(F.lit(list(checks)), F.col("stop.step")).cast("int") - 1
    )
    fact_rows = F.inline(
        F.slice(fact_structs, 1, F.coalesce(passed_fact_count, F.lit(len(facts))))
    )
    return evidence.join(
        db_requirements.select("run_id", "deploy_user", "roles"), "run_id", "left"
    ).select("run_id", fact_rows.alias("check_name", "fact", "fact_value"))


def passed_check_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evidence from each passed check, such as the engine, deploy user and tag."""
    tables = read_evidence(Estate(spark, data_dir))
    db_requirements = database_needs(
        tables["runs"], tables["repo_files"], tables["input_files"]
    )
    return list_check_evidence(gather_evidence(**tables), db_requirements)
