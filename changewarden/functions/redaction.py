"""Column expressions that redact tokens and passwords from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewarden.functions.arrays import coalesce_empty_array
from changewarden.functions.text import ColumnOrName, or_empty

# Placeholders for an embedded secret, an entire value and a URL's userinfo, respectively.
REDACTED = "[REDACTED]"
MASK = "***"
REDACTED_USERINFO = "<redacted>"


def redact_secrets(text: ColumnOrName, secrets: ColumnOrName) -> Column:
    """Replace every literal occurrence of each secret, in list order.

    Null and empty secrets are ignored, and a null list leaves the text unchanged.
    """
    return F.aggregate(
        coalesce_empty_array(secrets),
        text,
        lambda acc, secret: F.replace(acc, or_empty(secret), F.lit(REDACTED)),
    )


def redact_userinfo(url: ColumnOrName) -> Column:
    """Redact everything between a URL's first ``://`` and the next ``@``."""
    return F.regexp_replace(
        url, r"(?s)\A((?>.*?://))[^@]*+@", f"$1{REDACTED_USERINFO}@"
    )
