"""Regex-based checks for the four rules that every ``CREATE TABLE`` must satisfy."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewarden.functions.patterns import extract, matches
from changewarden.functions.text import null_if_empty
from changewarden.functions.values import is_true
from changewarden.operators.rows import with_pushdown_barrier
from changewarden.plans.lint.lexing import first_match_line, number_statements
from changewarden.plans.lint.texts import check_without_shuffle
from changewarden.plans.scripts.sql_text import statements, unqualified_name
from changewarden.sources.estate import Estate

# In-house table conventions.
AUDIT_COLUMNS = ("FC_USUARIO_ACTUALIZA", "FD_FECHA_ACTUALIZACION", "FD_FECHA_CREACION")
TABLE_PREFIXES = ("TA", "TT", "TC", "TH")
MAX_NAME_LENGTH = 15

CREATES_TABLE = r'(?i)\bCREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?([\w."]+)'
ALTERS_TABLE = r'(?i)\bALTER\s+TABLE\s+(?:IF\s+EXISTS\s+)?(?:ONLY\s+)?([\w."]+)'
PRIMARY_KEY = r"(?i)\bPRIMARY\s+KEY\b"
ENDS_WITH_TABLESPACE = r'(?i)\bTABLESPACE\s+[\w"]+\s*$'

_LOCATION_COLUMNS = ("text_id", "stmt_no", "line_no")


def _table_name(statement: Column, pattern: str) -> Column:
    return unqualified_name(null_if_empty(extract(statement, pattern)))


def with_table_name(statements_df: DataFrame) -> DataFrame:
    """Add ``table_name``: the table a statement creates, or null if it creates none."""
    name = _table_name(F.col("statement"), CREATES_TABLE)
    return with_pushdown_barrier(statements_df, "table_name", name)


def missing_audit_columns() -> Column:
    """Return the audit columns missing from a statement as a comma-separated string."""
    missing = (
        F.when(~matches("statement", rf"(?i)\b{name}\b"), name)
        for name in AUDIT_COLUMNS
    )
    return F.concat_ws(",", *missing)


def has_bad_prefix() -> Column:
    """Return whether the table name lacks a standard prefix."""
    return ~F.upper(F.substring("table_name", 1, 2)).isin(*TABLE_PREFIXES)


def has_long_name() -> Column:
    """Return whether the table name exceeds ``MAX_NAME_LENGTH``."""
    return F.length("table_name") > MAX_NAME_LENGTH


def lacks_tablespace() -> Column:
    """Return whether the statement lacks a trailing ``TABLESPACE`` clause."""
    return ~matches("statement", ENDS_WITH_TABLESPACE)


def _table_statements(texts: DataFrame, pattern: str) -> DataFrame:
    """Return statements matching ``pattern`` from texts that contain the ``CREATE`` keyword."""
    candidates = texts.filter(matches("content", r"(?i)\bCREATE\b"))
    numbered = number_statements(candidates, statements("content"))
    matched = numbered.filter(matches("statement", pattern))
    return with_table_name(matched).withColumn(
        "line_no", first_match_line(CREATES_TABLE)
    )


def find_unaudited_tables(texts: DataFrame) -> DataFrame:
    """Return new tables that lack audit columns, which are listed in ``missing_columns``."""
    return (
        _table_statements(texts, CREATES_TABLE)
        .select(
            *_LOCATION_COLUMNS,
            "table_name",
            missing_audit_columns().alias("missing_columns"),
        )
        .filter(F.col("missing_columns") != "")
    )


def find_misnamed_tables(texts: DataFrame) -> DataFrame:
    """Return new tables with invalid names, flagged as ``bad_prefix`` or ``too_long``."""
    return (
        _table_statements(texts, CREATES_TABLE)
        .select(*_LOCATION_COLUMNS, "table_name")
        .withColumns({"bad_prefix": has_bad_prefix(), "too_long": has_long_name()})
        .filter(F.col("bad_prefix") | F.col("too_long"))
    )


def find_unplaced_tables(texts: DataFrame) -> DataFrame:
    """Return new tables whose statement does not end with a ``TABLESPACE`` clause."""
    tables = _table_statements(texts, CREATES_TABLE)
    return tables.filter(lacks_tablespace()).select(*_LOCATION_COLUMNS, "table_name")


def find_unkeyed_tables(texts: DataFrame) -> DataFrame:
    """Return new tables with no primary key added by another statement in the same text."""
    statement = F.col("statement")
    pk_table = F.when(
        matches(statement, PRIMARY_KEY), _table_name(statement, ALTERS_TABLE)
    )
    table_by_role = F.create_map(
        F.lit("creates"), "table_name", F.lit("keys"), pk_table
    )
    table_window = Window.partitionBy("text_id", F.upper("table_name"))
    pk_stmt_no = F.when(F.col("role") == "keys", F.col("stmt_no"))
    has_primary_key = (F.min(pk_stmt_no).over(table_window) < F.col("stmt_no")) | (
        F.max(pk_stmt_no).over(table_window) > F.col("stmt_no")
    )
    return (
        _table_statements(texts, f"{CREATES_TABLE}|{PRIMARY_KEY}")
        .select(
            *_LOCATION_COLUMNS, F.explode(table_by_role).alias("role", "table_name")
        )
        .dropna(subset="table_name")
        .withColumn("is_keyed", is_true(has_primary_key))
        .filter((F.col("role") == "creates") & ~F.col("is_keyed"))
        .select(*_LOCATION_COLUMNS, "table_name")
    )


def rule_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new tables that lack any of the three audit columns."""
    return check_without_shuffle(
        Estate(spark, data_dir).balanced("input_files"), find_unaudited_tables
    )


def rule_table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new tables whose name has no standard prefix or is too long."""
    return check_without_shuffle(
        Estate(spark, data_dir).balanced("input_files"), find_misnamed_tables
    )


def rule_tablespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new tables that do not specify a tablespace."""
    return check_without_shuffle(
        Estate(spark, data_dir).balanced("input_files"), find_unplaced_tables
    )


def rule_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new tables with no primary key added by a separate statement in the same script."""
    return check_without_shuffle(
        Estate(spark, data_dir).balanced("input_files"), find_unkeyed_tables
    )
