"""Run statuses, exit codes and step order."""

from pyspark.sql import Column

from changewarden.functions.values import map_values

PASSED = "PASSED"
FAILED = "FAILED"
ABORTED = "ABORTED"
USAGE_ERROR = "USAGE_ERROR"

# Exit code for each run-level status.
EXIT_CODES = {PASSED: 0, FAILED: 1, USAGE_ERROR: 2, ABORTED: 130}

INPUT_CHECK = "input-check"
CLEANUP = "cleanup"

# Run steps in their fixed execution order. The input check is recorded only when it fails.
STEP_ORDER = (
    INPUT_CHECK,
    "preflight",
    "clone",
    "engine-guard",
    "overlay",
    "container-start",
    "readiness-probe",
    "schema-setup",
    "pom-driver-inject",
    "properties-patch",
    "pre-sync-validate",
    "sync",
    "first-tag",
    "rollback",
    CLEANUP,
)


def exit_code(status: Column) -> Column:
    """Map a run status to its exit code, treating unknown statuses as usage errors."""
    return map_values(status, EXIT_CODES, otherwise=EXIT_CODES[USAGE_ERROR])
