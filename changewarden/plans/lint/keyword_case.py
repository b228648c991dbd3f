"""Check that reserved words are written in upper case."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.arrays import running
from changewarden.functions.patterns import extract, extract_all
from changewarden.functions.text import line_ends
from changewarden.plans.lint.texts import check_without_shuffle
from changewarden.sources.estate import Estate

# Keywords checked by this rule.
RESERVED_WORDS = """
    ADD ALTER BEGIN BIGINT CONSTRAINT CREATE DELETE DROP END FROM GRANT INDEX INSERT INTEGER INTO
    KEY NAME NOT NULL ON PRIMARY SELECT SET TABLE TEXT TO UPDATE VALUES VARCHAR WHERE
""".split()

_SKIPPED = r"""--[^\n]*+|'[^']*+'|"[^"]*+\""""
_MISCASED_KEYWORD = rf"(?=[A-Z]*+[a-z])(?i:{'|'.join(RESERVED_WORDS)})(?!\w)"

# Splits a script into consecutive segments, each ending with a miscased keyword.
_UP_TO_MISCASED_KEYWORD = (
    rf"\G(?:[^\w'\"-]++|(?!{_MISCASED_KEYWORD})\w++|{_SKIPPED}|\W)*+\w++"
)


def _measure_segment(stretch: Column) -> Column:
    suffix = F.right(stretch, F.lit(max(map(len, RESERVED_WORDS))))
    return F.struct(
        line_ends(stretch).alias("lines"),
        F.length(F.substring_index(stretch, "\n", -1)).alias("columns"),
        extract(suffix, r"\w+$", 0).alias("word"),
    )


def _combine_offsets(earlier: Column, later: Column) -> Column:
    """Combine the offsets of two consecutive segments; a newline resets the column offset."""
    column_offset = F.when(later["lines"] == 0, earlier["columns"]).otherwise(0)
    return F.struct(
        (earlier["lines"] + later["lines"]).alias("lines"),
        (column_offset + later["columns"]).alias("columns"),
        later["word"].alias("word"),
    )


def find_miscased_keywords(texts: DataFrame) -> DataFrame:
    """Return each non-uppercase reserved word outside comments and quotes, with its position."""
    segments = extract_all("content", _UP_TO_MISCASED_KEYWORD, 0)
    end_offsets = running(F.transform(segments, _measure_segment), _combine_offsets)
    return texts.select("text_id", F.inline(end_offsets)).select(
        "text_id",
        (F.col("lines") + 1).alias("line_no"),
        (F.col("columns") - F.length("word") + 1).alias("col_no"),
        "word",
    )


def rule_keyword_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every reserved word in a pending script that is not in upper case."""
    return check_without_shuffle(
        Estate(spark, data_dir).balanced("input_files"), find_miscased_keywords
    )
