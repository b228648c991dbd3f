"""Joins that keep partitions balanced when a join key is skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values within this distance of the batch maximum always fall in the same range as the maximum.
_NEAR_DISTANCE = 256


def _with_fresh_key(df: DataFrame, key: str) -> DataFrame:
    """Regenerate the key column so the planner no longer treats the rows as partitioned by it."""
    return df.withColumn(key, F.explode(F.array(key)))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table to a DataFrame that may have many rows per key.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions. Splitting applies only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning, which rules out a plain join to an aggregate or
    a chain of joins on one key. This join always meets both conditions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return _with_fresh_key(
        df.join(_with_fresh_key(lookup_df, keys[0]), keys, how), keys[0]
    )


def batch_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate that limits a large table to the ranges of an integer column in a batch.

    Values are bucketed by the bit length of their distance from the maximum. This gives fewer than
    64 ranges and stops an outlier from pulling in everything between it and the other values.
    The bounds are literals, so Parquet statistics can be used to skip files that cannot match.
    """
    bounds = F.min(column), F.max(column)
    min_value, max_value = batch.agg(*bounds).first()
    if min_value is None or max_value - min_value <= _NEAR_DISTANCE:
        return F.col(column).between(min_value, max_value)
    distance = F.greatest(float(max_value) - F.col(column), F.lit(_NEAR_DISTANCE))
    ranges = batch.groupBy(F.floor(F.log2(distance))).agg(*bounds).collect()
    return reduce(
        or_, (F.col(column).between(lower, upper) for _, lower, upper in ranges)
    )
