"""Helpers for reshaping DataFrames and avoiding recomputation."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewarden.functions.text import ColumnOrName

# Must be enabled when a plan is cached, or skewed partitions in its final join are not split.
_ADAPTIVE_CACHING_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def with_pushdown_barrier(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Predicate pushdown moves a filter on an ordinary column below the projection, duplicating the
    column's expression. Generator output is never recomputed that way.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))


def explode_numbered(
    rows: DataFrame,
    array: ColumnOrName,
    position_col: str,
    element_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position.

    With ``keep_empty``, a null or empty array produces one row with position 0 and a null element.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return rows.select("*", explode(array).alias(position_col, element_col)).withColumn(
        position_col, F.coalesce(F.col(position_col) + 1, F.lit(0))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame while several writes reuse it; lost partitions are recomputed."""
    conf = rows.sparkSession.conf
    previous = conf.get(_ADAPTIVE_CACHING_CONF)
    conf.set(_ADAPTIVE_CACHING_CONF, "true")
    try:
        rows.persist()
    finally:
        conf.set(_ADAPTIVE_CACHING_CONF, previous)
    try:
        yield rows
    finally:
        rows.unpersist()
