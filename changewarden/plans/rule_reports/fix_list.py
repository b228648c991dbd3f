"""List outstanding violations from the latest rule report per developer and repository."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changewarden.functions.arrays import coalesce_empty_array
from changewarden.functions.json_documents import parse_document
from changewarden.functions.text import ascii_upper
from changewarden.functions.values import map_values
from changewarden.operators.rows import with_pushdown_barrier, explode_numbered
from changewarden.plans.rule_reports.documents import report_schema
from changewarden.plans.rule_reports.metrics import SEVERITIES
from changewarden.sources.estate import Estate

# Violation guidance fields by output column. Values can be any JSON type; only strings are shown.
_GUIDANCE_FIELDS = {
    "description": "description",
    "solution": "solution",
    "offending_statement": "offendingStatement",
}


def _build_fix_items(file: Column, file_no: Column) -> Column:
    severity_ranks = {
        severity.upper(): rank for rank, severity in enumerate(SEVERITIES)
    }

    def extract_string(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

    def build_item(violation: Column, violation_no: Column) -> Column:
        details = F.struct(
            file["fileName"].alias("file_name"),
            violation["line"].try_cast("int").alias("line_no"),
            violation["ruleId"].alias("rule_id"),
            *(violation[name].alias(name) for name in ("severity", "message")),
            *(
                extract_string(violation[field]).alias(name)
                for name, field in _GUIDANCE_FIELDS.items()
            ),
        )
        rank = map_values(
            ascii_upper(violation["severity"]), severity_ranks, len(severity_ranks)
        )
        return F.struct(
            F.array(rank, file_no, violation_no).alias("order"), details.alias("shown")
        )

    return F.transform(coalesce_empty_array(file["violations"]), build_item)


def list_fixes(rule_reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank violations by severity in the latest valid report per developer and repository."""
    schema = report_schema(
        *(f"{field}: variant" for field in _GUIDANCE_FIELDS.values())
    )
    report = parse_document(F.col("body"), StructType.fromDDL(schema))
    items = F.flatten(F.transform("report.fileReport", _build_fix_items))
    latest = F.max_by(F.struct("run_id", "items"), F.struct("started_at", "run_id"))
    fix_lists = (
        with_pushdown_barrier(rule_reports, "report", report)
        .filter(F.col("report").isNotNull())
        .select("run_id", items.alias("items"))
        .join(runs, "run_id")
        .groupBy("repo_id", "developer")
        .agg(latest.alias("latest"))
    )
    return explode_numbered(
        fix_lists, F.sort_array("latest.items"), "item_no", "item"
    ).select("latest.run_id", "item_no", "repo_id", "developer", "item.shown.*")


def developer_fix_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each developer's violations with their location and suggested fix, most severe first."""
    catalog = Estate(spark, data_dir)
    return list_fixes(catalog.balanced("rule_reports"), catalog.table("runs"))
