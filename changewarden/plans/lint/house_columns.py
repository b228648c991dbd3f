"""House rules for columns and key constraints.

Table statements are first split into column definitions and constraints. Some rules check each
element in isolation. Others require a comment or an index, which any script in the run may provide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewarden.functions.arrays import matching_condition_names
from changewarden.functions.patterns import extract, matches
from changewarden.functions.text import line_ends
from changewarden.functions.values import case_when, map_values
from changewarden.operators.joins import lookup_join
from changewarden.plans.lint.lexing import IF_EXISTS, find_pattern_matches
from changewarden.plans.lint.texts import join_findings_to_scripts
from changewarden.plans.scripts.sql_text import unqualified_name

# Allowed data types for each column name prefix.
PREFIX_TYPES = {
    "fi_": "smallint integer int int2 int4 int8 bigint smallserial serial bigserial".split(),
    "fn_": "numeric decimal money real double float float4 float8".split(),
    "fc_": "varchar character char text uuid json jsonb".split(),
    "fd_": "date time timestamp timestamptz interval".split(),
    "fb_": "boolean bool bytea".split(),
}
FLOAT_TYPES = "real double float float4 float8".split()

# PostgreSQL reserved words often used as identifiers, and words that indicate a monetary amount.
RESERVED_NAMES = (
    "all check column default desc end from group limit order table to user".split()
)
AMOUNT_WORDS = (
    "amount balance charge cost fare fee importe monto price saldo tariff total".split()
)

_TABLE_HEADER_PATTERN = rf'(?i)\b(?:CREATE|ALTER)\s+TABLE\s+{IF_EXISTS}([\w."]+)'
# Any two words count as a column definition, except keywords that start other clauses or follow
# an operand.
_NON_NAME_KEYWORDS = (
    "ADD|ALTER|CASE|CONSTRAINT|DROP|EXCLUDE|FOREIGN|LIKE|NOT|OWNER|PRIMARY|SELECT|SET"
)
_NON_TYPE_KEYWORDS = "AND|AS|ASC|BETWEEN|BY|DESC|FROM|I?LIKE|IN|IS|NOT|OR|SIMILAR|WITH"
_TYPE = rf"(?!(?:{_NON_TYPE_KEYWORDS})\b)[A-Z_]\w*+"
# Matches a table constraint up to its first column, or a full column definition. Capture groups:
# the text before the column name, the column name, and the data type.
_TABLE_ELEMENT = (
    rf"(?i)((?:\bPRIMARY\s+KEY|\bFOREIGN\s+KEY|\bUNIQUE)\s*+\(\s*+"
    rf"|(?:[(,]|\bADD\s+(?:COLUMN\s+)?+{IF_EXISTS})\s*+"
    rf'(?!(?:{_NON_NAME_KEYWORDS})\b)(?="?\w++"?\s++{_TYPE}))'
    rf'"?(\w++)"?(?:\s++({_TYPE})(?:[^,()]++|\([^()]*+\))*+)?'
)
# Statements that reference a column. Capture groups: the table name and the column name.
_COMMENT = r'(?i)\bCOMMENT\s+ON\s+COLUMN\s+([\w."]+)\."?(\w+)'
_INDEX = r'(?i)\bINDEX\b[^;(]*?\bON\s+(?:ONLY\s+)?([\w."]++)[^;(]*+\(\s*"?(\w+)'

CONSTRUCTS = {"table": _TABLE_HEADER_PATTERN, "comment": _COMMENT, "index": _INDEX}


def _extract_name(pattern: str, group: int) -> Column:
    return F.lower(unqualified_name(extract("excerpt", pattern, group)))


def find_table_elements(code: DataFrame) -> DataFrame:
    """Return a row labelled ``part`` for each column definition and key constraint in ``code``."""
    tables = find_pattern_matches(
        code, "code", {"table": f"{_TABLE_HEADER_PATTERN}[^;]*+"}
    ).select(
        "text_id",
        _extract_name(_TABLE_HEADER_PATTERN, 1).alias("table_name"),
        F.col("line_no").alias("first_line"),
        F.col("excerpt").alias("statement"),
    )
    name_line_offset = (
        F.col("line_no") - 1 + line_ends(extract("excerpt", _TABLE_ELEMENT))
    )
    return find_pattern_matches(tables, "statement", {"part": _TABLE_ELEMENT}).select(
        "text_id",
        "label",
        (F.col("first_line") + name_line_offset).alias("line_no"),
        F.ltrim("excerpt", F.lit("(,")).alias("excerpt"),
        "table_name",
        _extract_name(_TABLE_ELEMENT, 2).alias("column_name"),
        _extract_name(_TABLE_ELEMENT, 3).alias("type_name"),
    )


def find_column_definition_violations(match_rows: DataFrame) -> DataFrame:
    """Find prefix/type mismatches, reserved names and floating-point money, labelled by rule ID."""
    label = F.col("label")
    name = F.col("column_name")
    type_name = F.col("type_name")
    prefix = F.substring(name, 1, 3)
    expected_prefix = case_when((type_name.isin(t), p) for p, t in PREFIX_TYPES.items())
    identifier = case_when(
        [
            (label == "table", _extract_name(_TABLE_HEADER_PATTERN, 1)),
            (type_name != "", name),
        ]
    )
    violation_conditions = {
        "HR203": prefix.isin(*PREFIX_TYPES)
        & (type_name != "")
        & ~prefix.eqNullSafe(expected_prefix),
        "HR217": identifier.isin(RESERVED_NAMES),
        "HR219": type_name.isin(FLOAT_TYPES) & name.rlike("|".join(AMOUNT_WORDS)),
    }
    definitions = match_rows.filter(label.isin("table", "part"))
    return definitions.withColumn(
        "label", F.explode(matching_condition_names(violation_conditions))
    )


def find_missing_comments_and_indexes(
    match_rows: DataFrame, scripts: DataFrame
) -> DataFrame:
    """Find new columns without a comment and unindexed foreign keys, labelled by rule ID.

    A foreign key counts as indexed only if it is the leading column of an index.
    """
    label = F.col("label")
    is_table_element = F.col("label") == "part"
    is_required = {
        "HR201": F.col("type_name") != "",
        "HR206": matches("excerpt", r"(?i)\b(?:FOREIGN|REFERENCES)\b"),
    }
    is_provided = {
        "HR201": label == "comment",
        "HR206": (label == "index")
        | (is_table_element & matches("excerpt", r"(?i)\b(?:PRIMARY|UNIQUE)\b")),
    }

    def get_referenced_name(name: str, group: int) -> Column:
        names = {
            "comment": _extract_name(_COMMENT, group),
            "index": _extract_name(_INDEX, group),
        }
        return map_values(label, names, otherwise=F.col(name)).alias(name)

    required = match_rows.filter(is_table_element).withColumn(
        "label", F.explode(matching_condition_names(is_required))
    )
    provided = match_rows.filter(label.isin("part", "comment", "index")).select(
        "text_id",
        get_referenced_name("table_name", 1),
        get_referenced_name("column_name", 2),
        F.explode(matching_condition_names(is_provided)).alias("label"),
    )
    join_keys = ["run_id", "table_name", "column_name", "label"]
    provided_keys = (
        join_findings_to_scripts(provided, scripts).select(*join_keys).distinct()
    )
    return lookup_join(
        join_findings_to_scripts(required, scripts),
        provided_keys,
        join_keys,
        "left_anti",
    )
