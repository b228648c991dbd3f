"""SQL text helpers shared by the regex checks. Quoted text gets no special handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewarden.functions.text import ColumnOrName


def strip_comments(content: ColumnOrName) -> Column:
    """Remove ``--`` comments, keeping newlines to preserve line numbers."""
    return F.regexp_replace(content, r"--[^\n]*", "")


def statements(content: ColumnOrName) -> Column:
    """Strip comments and split on semicolons, keeping empty statements."""
    return F.split(strip_comments(content), ";")


def strip_quotes(name: Column) -> Column:
    """Remove double quotes from an identifier."""
    return F.replace(name, F.lit('"'))


def unqualified_name(name: Column) -> Column:
    """Remove the schema qualifier and double quotes from an identifier."""
    return strip_quotes(F.substring_index(name, ".", -1))
