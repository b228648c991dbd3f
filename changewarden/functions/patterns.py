r"""Regular expressions with ASCII word boundaries and LF as the only line terminator.

In Java, ``\b`` treats accented letters as word characters although ``\w`` does not, ``$`` also
matches before a trailing line terminator, and ``.`` stops at five different line terminators.
This module rewrites patterns to match the semantics of most other regex engines.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewarden.functions.text import ColumnOrName

_SYNTAX = re.compile(
    r"""
    \\b(?P<initial>[A-Za-z])(?![?*+{])                                  # a boundary before a word
    | \\b(?=\((?:\?:)?(?P<words>[A-Za-z]+(?:\|[A-Za-z]+)*)\)(?![?*{]))  # ... or a choice of words
    | \[(?P<members>\^?\]?(?:\[:[a-z]+:\]|\\.|[^\]\\])*)\]              # a character class
    | \\Q.*?\\E | \\. | \$                                              # quoted text, escape, end
    """,
    re.DOTALL | re.VERBOSE,
)
_CLASS_SYNTAX = re.compile(r"\[:(?P<posix>[a-z]+):\]|(?P<escape>\\.)|[\[&]")
_ASSERTIONS = {
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
    "$": r"\z",
}


def _rewrite_in_class(token: re.Match) -> str:
    """Convert POSIX classes to Java syntax and escape its class metacharacters ``[`` and ``&``."""
    if token["posix"]:
        name = "XDigit" if token["posix"] == "xdigit" else token["posix"].capitalize()
        return rf"\p{{{name}}}"
    return token["escape"] or "\\" + token[0]


def _rewrite(token: re.Match) -> str:
    # Check the first letter before the word boundary so the matcher rejects most positions early.
    if token["initial"]:
        return rf"{token['initial']}(?<!\w\w)"
    if token["words"]:
        initials = "".join(word[0] for word in token["words"].split("|"))
        return rf"(?=[{initials}])(?<!\w)"
    if token["members"] is not None:
        members = _CLASS_SYNTAX.sub(_rewrite_in_class, token["members"])
        return f"[{members}]"
    return _ASSERTIONS.get(token[0], token[0])


def to_java_regex(pattern: str) -> str:
    """Rewrite a pattern for the Java regex engine used by Spark."""
    return "(?d)" + _SYNTAX.sub(_rewrite, pattern)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern matches anywhere in the string."""
    return F.regexp_like(text, F.lit(to_java_regex(pattern)))


def extract(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or an empty string if there is no match."""
    return F.regexp_extract(text, to_java_regex(pattern), group)


def extract_all(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a capture group from every non-overlapping match, left to right."""
    return F.regexp_extract_all(text, F.lit(to_java_regex(pattern)), group)


def count_matches(text: ColumnOrName, pattern: str) -> Column:
    """Count the non-overlapping matches."""
    return F.regexp_count(text, F.lit(to_java_regex(pattern)))


def replace_all(text: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Replace every match of the pattern."""
    return F.regexp_replace(text, to_java_regex(pattern), replacement)


def text_before(text: ColumnOrName, pattern: str) -> Column:
    """Return the substring before the first match, or the whole string if there is no match."""
    return replace_all(text, f"(?:{pattern})(?s:.*)", "")
