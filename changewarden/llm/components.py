"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewarden.llm.frames import stage
from changewarden.operators.joins import lookup_join


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), "low")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = lookup_join(edges, _min_neighbours(edges, "high"), "high", "inner")
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = nodes.groupBy("node").agg(
        F.bool_or("is_high").alias("tied"), F.count("*").alias("n")
    )
    return degrees.filter("tied AND n > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum id in its component.

    Roots themselves have no row, and edges with a null endpoint are ignored. The iteration count is
    logarithmic in component size. Each iteration is materialized to scratch space, and none
    collects a whole component or a node's neighbours in one place.
    """
    src, dst = pairs.columns
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    edges = stage(pairs.filter(F.col(src) != F.col(dst)).select(*endpoints).distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")
