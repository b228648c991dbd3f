"""House rules for schemas and routines. Each check labels its violations with the rule ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewarden.functions.patterns import extract, extract_all, matches, replace_all
from changewarden.operators.joins import lookup_join
from changewarden.plans.lint.lexing import IF_EXISTS
from changewarden.plans.lint.texts import join_findings_to_scripts

_QUALIFIED_OBJECT = (
    r"(?i)\b(?:CREATE|REPLACE|ALTER|DROP)\s+(?:TABLE|VIEW|INDEX|SEQUENCE|TYPE|FUNCTION|PROCEDURE)"
    rf'\s+{IF_EXISTS}"?(\w+)"?\.[\w"]+'
)
_ROUTINE = (
    r"(?is)\bCREATE\s+(?:OR\s+REPLACE\s+)?(?:FUNCTION|PROCEDURE)\b[^;$]*+"
    r"(?:(?<quote>\$\w*\$).*?(?:\k<quote>|\z))?[^;]*+"
)
_DECLARATIONS = r"(?is)\bDECLARE\b(.*?)(?:\bBEGIN\b|\z)"
_ASSIGNMENTS = r"(?i)\bINTO\s+(?:STRICT\s+)?\w+(?:\s*,\s*\w+)*+|\b\w++\s*:="

CONSTRUCTS = {"qualified_object": _QUALIFIED_OBJECT, "routine": _ROUTINE}


def find_cross_schema_objects(match_rows: DataFrame, scripts: DataFrame) -> DataFrame:
    """Find objects outside the schema that most of the run's changes target."""
    qualified_objects = match_rows.filter(
        F.col("label") == "qualified_object"
    ).withColumns(
        {
            "schema_name": F.lower(extract("excerpt", _QUALIFIED_OBJECT)),
            "label": F.lit("HR204"),
        }
    )
    objects = join_findings_to_scripts(qualified_objects, scripts)
    primary_schemas = (
        objects.groupBy("run_id", "schema_name")
        .count()
        .groupBy("run_id")
        .agg(
            F.min_by("schema_name", F.struct(-F.col("count"), "schema_name")).alias(
                "schema_name"
            )
        )
    )
    return lookup_join(objects, primary_schemas, primary_schemas.columns, "left_anti")


def find_routines_without_search_path(match_rows: DataFrame) -> DataFrame:
    """Find routines that do not set ``search_path`` and so resolve names using the caller's."""
    return (
        match_rows.filter(F.col("label") == "routine")
        .filter(~matches("excerpt", r"(?i)\bSET\s+(?:LOCAL\s+)?search_path\b"))
        .withColumns(
            {"excerpt": F.substring_index("excerpt", "(", 1), "label": F.lit("HR220")}
        )
    )


def find_unused_variables(match_rows: DataFrame) -> DataFrame:
    """Find variables that are declared but never read, reported at the routine's first line."""
    routine = F.lower("excerpt")
    declarations = extract(routine, _DECLARATIONS)
    body = replace_all(replace_all(routine, _DECLARATIONS, " "), _ASSIGNMENTS, " ")
    usage_text = F.concat_ws(" ", extract_all(declarations, "=([^;]*)"), body)
    declared_variables = extract_all(declarations, r"(?:^|;)\s*+(\w+)")
    unused_variables = F.array_except(
        declared_variables, extract_all(usage_text, r"\w+", 0)
    )
    return (
        match_rows.filter(F.col("label") == "routine")
        .withColumn("excerpt", F.explode(unused_variables))
        .withColumn("label", F.lit("HR210"))
    )
