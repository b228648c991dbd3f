"""String expressions with Unicode-aware trimming and widths measured in code points."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Code points with the Unicode White_Space property. Spark's built-in trim only removes spaces.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
CONTROL_CHARACTERS = "".join(map(chr, range(0x20))) + "\x7f"

# Terminal escape sequences: colours and cursor keys, function keys, and two-character escapes.
TERMINAL_ESCAPE = r"\x1b(?:\[[0-9;]*[A-Za-z]|O[A-Za-z]|[^\[\x1b])"


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_control_chars(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace and control characters."""
    return F.btrim(text, F.lit(WHITE_SPACE + CONTROL_CHARACTERS))


def strip_terminal_escapes(text: ColumnOrName) -> Column:
    """Remove the escape sequences that a terminal adds to typed or pasted text."""
    return F.regexp_replace(text, TERMINAL_ESCAPE, "")


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    translated = F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(F.octet_length(text) == F.length(text), F.upper(text)).otherwise(
        translated
    )


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, returning null if any column is null."""
    return F.concat(*(F.lit(part) for part in parts))


def before_first(text: ColumnOrName, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return F.substring_index(text, separator, 1)


def after_first(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first separator, or null if there is none."""
    position = F.instr(text, separator)
    return F.when(position > 0, F.substr(text, position + len(separator)))


def occurrences(text: ColumnOrName, substring: Column) -> Column:
    """Count the non-overlapping occurrences of a non-empty literal substring."""
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, substring))
    return (removed_bytes / F.octet_length(substring)).cast("int")


def line_ends(text: ColumnOrName) -> Column:
    """Count the LF characters in a string."""
    return occurrences(text, F.lit("\n"))


def pad_right(text: ColumnOrName, width: int) -> Column:
    """Right-pad with spaces to ``width`` code points without truncating longer strings."""
    return F.concat(text, F.repeat(F.lit(" "), width - F.length(text)))


def pad_left(text: ColumnOrName, width: int, fill_char: str = " ") -> Column:
    """Left-pad to ``width`` code points without truncating longer strings."""
    return F.concat(F.repeat(F.lit(fill_char), width - F.length(text)), text)


def file_lines(content: Column) -> Column:
    """Split file content on LF or CRLF. A trailing newline does not add an empty line."""
    lines = F.split(F.regexp_replace(content, r"\r?\n\z|\r\z", ""), r"\r?\n")
    return F.when(content == "", F.array()).otherwise(lines)


def sha256(text: ColumnOrName) -> Column:
    """Return the SHA-256 digest of a string's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def size_bytes(text: ColumnOrName) -> Column:
    """Return the length of a string in UTF-8 bytes."""
    return F.octet_length(text).cast("bigint")
