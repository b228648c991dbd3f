"""Null handling, conditional expressions and set fingerprints."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewarden.functions.text import ColumnOrName


def coalesce_zero(number: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(number, F.lit(0))


def is_true(condition: ColumnOrName) -> Column:
    """Treat a null condition as false, so that missing data never passes a check."""
    return F.coalesce(condition, F.lit(False))


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the result of the first ``(condition, result)`` pair whose condition is true."""
    case_expr = F.when(F.lit(False), None)
    for condition, result in cases:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(otherwise)


def map_values(key: Column, mapping: dict, otherwise: object = None) -> Column:
    """Map a column's values using a small literal dictionary."""
    return case_when(((key == k, value) for k, value in mapping.items()), otherwise)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def set_fingerprint(digest: ColumnOrName) -> Column:
    """Aggregate the SHA-256 hex digests of distinct members into one digest for the set.

    The digests are combined with XOR, which is order-independent and supports partial aggregation
    before the shuffle, so the full set is never collected on a single node.
    """
    words = (
        F.conv(F.substring(digest, start, 16), 16, -10) for start in range(1, 65, 16)
    )
    return F.format_string(
        "%016x" * 4, *(F.bit_xor(word.cast("bigint")) for word in words)
    )
