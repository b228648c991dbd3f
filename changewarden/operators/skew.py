"""Separate the few skewed groups from the rest so that each can use a suitable query plan."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewarden.operators.joins import lookup_join
from changewarden.storage.scratch import materialize

# Maximum number of keys to inline in an IN filter, which is pushed down to the Parquet scan.
MAX_LISTED_KEYS = 1000


class GroupsBySize(NamedTuple):
    """A table's rows split by group size. ``large`` is None if there are no large groups."""

    small: DataFrame
    large: DataFrame | None


def split_by_size(
    df: DataFrame,
    key: str,
    threshold: int,
    max_listed_keys: int = MAX_LISTED_KEYS,
    size: Column | int = 1,
) -> GroupsBySize:
    """Split off groups whose total ``size`` exceeds ``threshold``. The key must not be null.

    Group sizes are computed eagerly. The default is a row count, which reads only the key column.
    """
    group_sizes = df.groupBy(key).agg(F.sum(F.lit(size)).alias("total"))
    large_keys = group_sizes.filter(F.col("total") > threshold).select(key)
    collected_keys = [row[key] for row in large_keys.take(max_listed_keys + 1)]
    if not collected_keys:
        return GroupsBySize(df, None)
    if len(collected_keys) <= max_listed_keys:
        is_large = F.col(key).isin(collected_keys)
        return GroupsBySize(df.filter(~is_large), df.filter(is_large))
    large_keys = materialize(large_keys)
    return GroupsBySize(
        lookup_join(df, large_keys, key, "left_anti"),
        lookup_join(df, large_keys, key, "left_semi"),
    )


def build_join_prefilter(df: DataFrame, column: str) -> Column:
    """Build a predicate that lets the scan before a join skip rows with no match in ``df``.

    Returns an IN filter if there are few distinct values, and a literal true otherwise.
    """
    distinct_values = [
        value for (value,) in df.select(column).distinct().take(MAX_LISTED_KEYS + 1)
    ]
    return (
        F.col(column).isin(distinct_values)
        if len(distinct_values) <= MAX_LISTED_KEYS
        else F.lit(True)
    )
