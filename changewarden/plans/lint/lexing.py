"""Lexing helpers for masking comments and literals and locating pattern matches in scripts."""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewarden.functions.arrays import let, present, running
from changewarden.functions.patterns import extract, extract_all, matches, text_before
from changewarden.functions.text import ColumnOrName, concat_text, line_ends
from changewarden.functions.values import case_when
from changewarden.operators.rows import with_pushdown_barrier, explode_numbered

# Optional keywords between an object's type and its name.
IF_EXISTS = r"(?:IF\s+(?:NOT\s+)?EXISTS\s+)?+(?:ONLY\s+)?+"

_COMMENT = r"--[^\n]*+|/\*(?s:.*?)(?:\*/|\z)"
_ESCAPE_STRING = r"(?<=\W[Ee])'(?:[^'\\]++|\\(?s:.)|'')*+'"
_DOLLAR_QUOTE = r"\$(?:[A-Za-z_]\w*+)?\$"
_DOLLAR_STRING = rf"(?<![\w$])(?<quote>{_DOLLAR_QUOTE})(?s:.*?)\k<quote>"
_LITERAL = rf"{_ESCAPE_STRING}|'(?:[^']++|'')*+'|{_DOLLAR_STRING}"
_TOKEN = rf"""[^-/'"$]++|{_COMMENT}|{_LITERAL}|"[^"]*+"|(?s:.)"""
_ROUTINE_BODY_PREFIX = r"(?i)\b(?:AS|DO)(?:\s++LANGUAGE\s++\w++)?(?:\s++E)?\s*+\z"
_NESTED_QUERY = r"(?i)\(\s*+(?:SELECT|WITH|INSERT|UPDATE|DELETE)\b"


def _mask_token(stretch: Column) -> Column:
    is_comment = stretch.startswith("--") | stretch.startswith("/*")
    masked_literal = F.regexp_replace(stretch, r"(?!\A)[^\n](?!\z)", "_")
    return case_when(
        [
            (is_comment, F.regexp_replace(stretch, r"[^\n]+", " ")),
            (_is_literal(stretch), F.translate(masked_literal, "$", "'")),
            (stretch.startswith('"'), F.regexp_replace(stretch, r'[^\w"\n]', "_")),
        ],
        otherwise=stretch,
    )


def _is_literal(stretch: Column) -> Column:
    return (stretch.startswith("'") | stretch.startswith("$")) & (
        F.octet_length(stretch) > 1
    )


def _to_routine_body(literal: Column) -> Column:
    """Extract the code from a literal, mask its tokens and wrap it in untagged dollar quotes."""
    quote_length = F.length(extract(literal, rf"\A(?:'|{_DOLLAR_QUOTE})", 0))
    body = F.substring(literal, quote_length + 1, F.length(literal) - 2 * quote_length)
    unescaped = F.when(
        quote_length == 1, F.regexp_replace(body, r"['\\]'", "'")
    ).otherwise(body)
    code = F.array_join(F.transform(extract_all(unescaped, _TOKEN, 0), _mask_token), "")
    return concat_text("$$", code, "$$")


def mask_comments_and_literals(content: ColumnOrName) -> Column:
    """Mask a script's comments and the contents of its literals, preserving all newlines.

    A literal after ``AS`` or ``DO`` is a routine body and is treated as code, regardless of its
    quoting style. All other literals are normalized to single quotes.
    """

    def mask_tokens(tokens: Column) -> Column:
        def rewrite_token(stretch: Column, index: Column) -> Column:
            is_body = _is_literal(stretch) & matches(
                F.get(tokens, index - 1), _ROUTINE_BODY_PREFIX
            )
            return F.when(is_body, _to_routine_body(stretch)).otherwise(
                _mask_token(stretch)
            )

        return F.array_join(F.transform(tokens, rewrite_token), "")

    return let(extract_all(content, _TOKEN, 0), mask_tokens)


def split_nested_scopes(statement: Column) -> Column:
    """Split a statement with a nested query into its top-level and parenthesized scopes.

    Each scope's text excludes its nested scopes. Returns null if there is no nested query.
    """

    def split_by_depth(tokens: Column) -> Column:
        def get_scopes_at_depth(depth: Column) -> Column:
            scope_tokens = F.filter(
                tokens, lambda t: t.depth + (t.text == ")").cast("int") == depth
            )
            return F.split(F.array_join(scope_tokens["text"], " "), r"(?<=\))")

        return F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.array_max(tokens["depth"])), get_scopes_at_depth
            )
        )

    token_texts = extract_all(statement, r"[()]|[^()]++", 0)
    depth_deltas = F.transform(
        token_texts, lambda text: (text == "(").cast("int") - (text == ")").cast("int")
    )
    tokens = F.arrays_zip(
        token_texts.alias("text"), running(depth_deltas, operator.add).alias("depth")
    )
    return F.when(matches(statement, _NESTED_QUERY), let(tokens, split_by_depth))


def _cumulative_line_counts(segments: ColumnOrName) -> Column:
    """Return the cumulative newline count at the end of each consecutive text segment."""
    return running(
        F.transform(segments, lambda segment: line_ends(segment)), operator.add
    )


def number_statements(texts: DataFrame, statements: Column) -> DataFrame:
    """Explode each text into one row per ``statement``, with ``stmt_no`` and ``first_line``.

    ``statements`` must preserve every newline in the text. Line numbers are computed within each
    text's row to avoid a window function and its shuffle.
    """
    with_line_counts = F.arrays_zip(
        F.col("pieces").alias("text"),
        _cumulative_line_counts("pieces").alias("line_ends"),
    )
    texts = with_pushdown_barrier(texts, "pieces", statements)
    return explode_numbered(texts, with_line_counts, "stmt_no", "piece").select(
        "text_id",
        "stmt_no",
        F.col("piece.text").alias("statement"),
        (F.col("piece.line_ends") - line_ends("piece.text") + 1).alias("first_line"),
    )


def first_match_line(pattern: str) -> Column:
    """Return the script line number of a pattern's first match in a ``number_statements`` row."""
    return F.col("first_line") + line_ends(text_before("statement", pattern))


def find_pattern_matches(
    df: DataFrame, text_column: str, patterns: dict[str, str]
) -> DataFrame:
    """Return one row per pattern match, with its ``label``, ``excerpt`` and ``line_no``.

    All input columns except ``text_column`` are preserved. Backreferences must use named groups.
    """
    match_structs = (
        F.when(
            matches(text_column, pattern),
            F.struct(
                F.lit(label).alias("label"),
                extract_all(text_column, pattern, 0).alias("excerpts"),
                extract_all(text_column, rf"\G(?s:.*?)(?:{pattern})", 0).alias(
                    "with_lead_ins"
                ),
            ),
        )
        for label, pattern in patterns.items()
    )
    with_line_counts = F.arrays_zip(
        "excerpts", _cumulative_line_counts("with_lead_ins")
    )
    passthrough_columns = df.drop(text_column).columns
    return (
        df.select(*passthrough_columns, F.inline(present(*match_structs)))
        .select(
            *passthrough_columns,
            "label",
            F.inline(with_line_counts).alias("excerpt", "line_no"),
        )
        .withColumn("line_no", F.col("line_no") - line_ends("excerpt") + 1)
    )
