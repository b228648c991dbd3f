"""Tests for ordered scans, graph traversals and joins, covering skew and all execution modes."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changewarden.operators.graphs import (
    dependency_levels,
    find_reachable,
    bfs_by_joins,
    with_shortcut_edges,
)
from changewarden.operators.joins import lookup_join
from changewarden.operators.sequences import Sequences
from changewarden.operators.skew import split_by_size
from tests.comparing import rows
from tests.estates import at

IN_TASKS, MIXED, BY_JOINS = 1000, 5, 0


def make_edges_df(spark, *edges):
    return spark.createDataFrame(edges, "repo_id bigint, node string, target string")


def make_nodes_df(spark, *nodes):
    return spark.createDataFrame(nodes, "repo_id bigint, node string")


@pytest.mark.parametrize("max_listed_keys", [1, 2])
def test_split_by_size_isolates_large_groups_regardless_of_key_limit(
    spark, max_listed_keys
):
    df = spark.createDataFrame([(key,) for key in "aaabbcccd"], "key string")
    small_df, large_df = split_by_size(df, "key", 2, max_listed_keys)
    assert [
        "".join(key for (key,) in rows(split_df)) for split_df in (small_df, large_df)
    ] == ["bbd", "aaaccc"]
    assert split_by_size(df, "key", 3, max_listed_keys) == (df, None)


def test_numbered_sequences_match_window_partitioned_by_key(spark):
    rng = Random(1)
    data = [
        (key, number, number if rng.random() < 0.05 else None)
        for key in (1, 2)
        for number in rng.sample(range(-200, 200), 150)
    ]
    data += [(3, -50, 4), (3, 0, None), (3, 50, None)]
    df = spark.createDataFrame(data * 2, "key int, number int, value int")
    sequences = Sequences.numbered(df, "key", "number", block_size=7)
    window = Window.partitionBy("key").orderBy("number")
    previous_value = F.last("value", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    assert rows(sequences.with_latest_earlier(earlier=F.col("value"))) == rows(
        df.distinct().withColumn("earlier", previous_value)
    )
    assert rows(sequences.with_position("position")) == rows(
        df.distinct().withColumn("position", F.row_number().over(window))
    )


@pytest.mark.parametrize("block_size", [1, 100])
def test_ordered_sequences_look_back_across_blocks_and_break_ties(
    spread_session, block_size
):
    data = [("a", at(), 2), ("a", at(), 1), ("a", at(days=9), 0), ("b", at(hours=1), 3)]
    schema = "key string, time timestamp, id int"
    df = spread_session.createDataFrame([*data, (None, at(), 4)], schema)
    sequences = Sequences.ordered(df, ["key"], ["time", "id"], block_size)
    result_df = sequences.with_latest_earlier(previous=F.col("id"))
    assert rows(result_df, "id", "previous") == [(0, 2), (1, None), (2, 1), (3, None)]


@pytest.mark.parametrize("in_task_rows", [IN_TASKS, MIXED, BY_JOINS])
def test_find_reachable_returns_min_depths_and_handles_cycles(spark, in_task_rows):
    edges_df = make_edges_df(
        spark, *((1, *pair) for pair in "ab bc cd ac da xa".split()), (2, "a", "z")
    )
    result_df = find_reachable(
        make_nodes_df(spark, (1, "a"), (2, "a"), (3, "a")), edges_df, in_task_rows
    )
    assert rows(result_df) == [
        *((1, "a", 0), (1, "b", 1), (1, "c", 1), (1, "d", 2)),
        *((2, "a", 0), (2, "z", 1), (3, "a", 0)),
    ]


@pytest.mark.parametrize("in_task_rows", [IN_TASKS, MIXED, BY_JOINS])
def test_dependency_levels_use_longest_path_and_exclude_cycles(spark, in_task_rows):
    edges_df = make_edges_df(
        spark, *((1, *pair) for pair in "ba cb ca xy yx zx za".split()), (2, "a", "b")
    )
    nodes_df = make_nodes_df(
        spark, *((1, name) for name in "abcxyz"), (2, "a"), (2, "b")
    )
    assert rows(dependency_levels(nodes_df, edges_df, in_task_rows)) == [
        *((1, "a", 0), (1, "b", 1), (1, "c", 2)),
        *((2, "a", 1), (2, "b", 0)),
    ]


def test_shortcut_edges_reduce_bfs_iterations_on_long_chain(spark):
    chain_df = make_edges_df(spark, *((1, str(i), str(i + 1)) for i in range(1000)))
    reachable_df = bfs_by_joins(
        make_nodes_df(spark, (1, "0")), with_shortcut_edges(chain_df, chain_df)
    )
    assert rows(reachable_df.agg(F.count("*"), F.max("depth"))) == [(1001, 9)]


def test_chained_lookup_joins_split_skewed_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    join_key = (
        F.when(F.col("id") % 10 == 0, F.col("id") % 1000).otherwise(0).alias("key")
    )
    skewed_df = session.range(200_000).select("id", join_key)
    lookup_df = skewed_df.groupBy("key").count()

    joined_df = lookup_join(
        lookup_join(skewed_df, lookup_df, "key"),
        lookup_df.withColumnRenamed("count", "again"),
        "key",
    )
    totals_df = joined_df.groupBy("key").agg(
        F.sum("id"), F.max("count"), F.max("again")
    )

    assert len(totals_df.collect()) == 100
    assert (
        totals_df._jdf.queryExecution().executedPlan().toString().count("skew=true")
        == 2
    )
