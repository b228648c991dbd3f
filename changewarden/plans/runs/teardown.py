"""Teardown results per run: removed resources, retained resources and cleanup errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.plans.runs.statuses import FAILED, PASSED
from changewarden.plans.runs.verdicts import with_verdicts
from changewarden.sources.estate import Estate

REMOVED = "removed"
RETAINED = "retained"


def _resource_status(resource: str, status_if_created: Column | str) -> Column:
    was_created = F.array_contains("teardown.resource", resource)
    return F.when(was_created, status_if_created).otherwise("n/a").alias(resource)


def describe_teardown(runs: DataFrame, run_steps: DataFrame) -> DataFrame:
    """Return the cleanup outcome for each run that recorded a teardown.

    Resources are removed in reverse creation order, and errors are listed in that order. The
    workspace is retained for debugging unless the run passed and ``keep_workspace`` is false.
    """
    errors = F.reverse(F.array_compact("teardown.error"))
    has_errors = F.array_size(errors) > 0
    should_remove = (F.col("status") == PASSED) & ~F.col("keep_workspace")
    return with_verdicts(runs.filter(F.col("teardown").isNotNull()), run_steps).select(
        "run_id",
        F.when(has_errors, FAILED).otherwise(PASSED).alias("cleanup_status"),
        F.when(has_errors, F.array_join(errors, "; ")).alias("errors"),
        _resource_status("container", REMOVED),
        _resource_status("network", REMOVED),
        _resource_status(
            "workspace", F.when(should_remove, REMOVED).otherwise(RETAINED)
        ),
    )


def teardown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each run's container, network and workspace, and any cleanup errors."""
    catalog = Estate(spark, data_dir)
    return describe_teardown(catalog.table("runs"), catalog.table("run_steps"))
