"""Build the files that differ between a run's workspace and its repository."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.text import sha256, size_bytes
from changewarden.functions.values import case_when
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import cached
from changewarden.plans.repositories.build_file import (
    build_file_problem,
    inject_jdbc_driver,
)
from changewarden.plans.repositories.layout import (
    BUILD_FILE,
    PROPERTIES_FILE,
    profile_repositories,
)
from changewarden.plans.repositories.properties import decide_engine
from changewarden.plans.scripts.corpus import is_script, with_input_counts
from changewarden.plans.workspaces.connection import (
    render_patched_properties,
    with_template,
)
from changewarden.plans.workspaces.overlay import overlaid_path
from changewarden.plans.workspaces.provisioning import with_deploy_users
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder


def configure_runs(
    runs: DataFrame, repos: DataFrame, repo_files: DataFrame, input_files: DataFrame
) -> DataFrame:
    """Return each run's build file and properties, plus a ``skip_reason`` if it is skipped."""
    profiles = profile_repositories(repos, repo_files)
    repositories = with_template(inject_jdbc_driver(decide_engine(profiles)))
    skip_reason = case_when(
        [
            (F.col("script_count") == 0, "no_pending_scripts"),
            (F.col("pom_state").isNull(), "unknown_repository"),
            (
                F.col("reject_reason").isNotNull(),
                F.concat(F.lit("engine_"), "reject_reason"),
            ),
            (F.col("unreadable_count") > 0, "unreadable_script"),
        ],
        otherwise=build_file_problem(),
    )
    properties = render_patched_properties(
        user=F.coalesce("deploy_user", "db_user"),
        password=F.nvl2("deploy_user", "deploy_password", "db_password"),
    )
    with_users = with_deploy_users(
        with_input_counts(runs, input_files), repo_files, input_files
    )
    return lookup_join(with_users, repositories, "repo_id").select(
        "run_id",
        "repo_id",
        skip_reason.alias("skip_reason"),
        "pom",
        properties.alias("properties"),
    )


def _build_file_struct(rel_path: Column | str, origin: str, content_col: str) -> Column:
    return F.struct(
        F.lit(rel_path).alias("rel_path"),
        F.lit(origin).alias("origin"),
        F.col(content_col).alias("content"),
    )


def workspace_files(run_configs: DataFrame, input_files: DataFrame) -> DataFrame:
    """Return the scripts, build file and properties of each run that is not skipped.

    ``run_configs`` is the output of ``configure_runs``.
    """
    ready_runs = run_configs.filter(F.col("skip_reason").isNull())
    patched_files = F.array(
        _build_file_struct(BUILD_FILE, "pom", "pom"),
        _build_file_struct(PROPERTIES_FILE, "properties", "properties"),
    )
    scripts = lookup_join(
        input_files.filter(is_script()),
        ready_runs.select("run_id"),
        "run_id",
        "left_semi",
    )
    return (
        scripts.select(
            "run_id",
            _build_file_struct(overlaid_path(), "overlay", "content").alias("file"),
        )
        .unionByName(
            ready_runs.select("run_id", F.explode(patched_files).alias("file"))
        )
        .select("run_id", "file.*")
        .withColumns({"size_bytes": size_bytes("content"), "sha256": sha256("content")})
    )


def prepare_workspaces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each run's workspace: its scripts, patched build file and connection properties.

    Writes ``workspace_files`` in a single commit, so no workspace is partially updated, and
    records skip reasons in ``skipped_workspaces``. The properties contain the run's scratch
    database password, so ``workspace_files`` needs the same access controls as ``runs``.
    """
    catalog = Estate(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    input_files = catalog.table("input_files")
    tables = (
        catalog.balanced("runs"),
        catalog.table("repos"),
        catalog.table("repo_files"),
    )
    with cached(configure_runs(*tables, input_files)) as run_configs:
        skipped = run_configs.select("run_id", "repo_id", "skip_reason").dropna(
            subset="skip_reason"
        )
        Table(output / "skipped_workspaces").replace(skipped)
        files = Table(output / "workspace_files").replace(
            workspace_files(run_configs, input_files)
        )
    return files.read().drop("content")
