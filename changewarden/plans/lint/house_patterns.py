"""Built-in patterns for house rules that can be checked with a single regex match.

The catalog only provides titles for these rules, so the patterns are this library's interpretation.
"""

MAX_LINE_LENGTH = 120

# Allowed name prefixes for each constraint type.
CONSTRAINT_PREFIXES = {
    "PRIMARY": "PK_",
    "FOREIGN": "FK_",
    "UNIQUE": "UQ_|UK_",
    "CHECK": "CK_",
}

_TICKET = r"(?i:ticket)\W*\d|[A-Z]{2}-\d"
_COMPARISON_OPERATOR = r"\s*(?:[<>!]?=|<>|[<>])\s*"

# Matched against the raw script text.
LAYOUT_PATTERNS = {
    # Inconsistent indentation.
    "HR202": r"(?m)^(?: ++\t|\t++ |(?:  )*+ (?=[^\s*]))[ \t]*+\S+",
    # No ticket reference in the header comments.
    "HR205": rf"\A(?!\W*?(?:--(?:(?!{_TICKET}).)*+\s*+)++(?:{_TICKET}))\s*\S[^\r\n]*",
    # A line that is too long.
    "HR208": rf"(?m)^[^\r\n]{{{MAX_LINE_LENGTH + 1},}}",
    # No newline at end of file.
    "HR216": r"(?m)^[^\n]++\z",
}

# Matched against the script's code, with comments and literals masked.
CODE_PATTERNS = {
    # A constraint name without the prefix required for its type.
    "HR207": r'(?i)\bCONSTRAINT\s++"?+(?:{})\b'.format(
        "|".join(
            rf'(?!{prefix})\w+"?\s+{kind}'
            for kind, prefix in CONSTRAINT_PREFIXES.items()
        )
    ),
    # A handler that swallows every exception.
    "HR209": r"(?i)\bWHEN\s+OTHERS\s+THEN\s+(?:NULL\s*;|END\b)",
    # An explicit COMMIT.
    "HR211": r"(?i)\bCOMMIT(?:\s+(?:WORK|TRANSACTION))?\s*(?:;|\z)",
    # A column compared to a literal whose type does not match the column's prefix.
    "HR212": (
        r"(?i)\b(?:WHERE|AND|OR|ON)\s+(?:\w+\.)*+"
        rf"(?:F[IN]_\w+{_COMPARISON_OPERATOR}'[^']*'|F[CD]_\w+{_COMPARISON_OPERATOR}\d++)(?!::)"
    ),
    # A single-letter table alias.
    "HR213": r'(?i)\b(?:FROM|JOIN|UPDATE)\s+[\w."]++\s+(?:AS\s+)?[A-Z]\b',
    # An unquoted value concatenated into dynamic SQL.
    "HR214": r"(?i)\bEXECUTE\s+(?!ON\b|FUNCTION\b|PROCEDURE\b)[^;]*?\|\|\s*+(?!quote_|')\w+",
    # A sequence without an upper bound.
    "HR215": r"(?i)\bCREATE\s+SEQUENCE\b(?![^;]*\bMAXVALUE\s+\d)[^;]*",
    # A redundant DEFAULT NULL.
    "HR218": r"(?i)\bDEFAULT\s+NULL\b",
}
