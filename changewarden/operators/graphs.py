"""Traversals over one directed graph per repository.

Nearly all of these graphs are tiny, so scheduling overhead would dominate a distributed join per
level. Each graph's rows are therefore counted first. Graphs within a size threshold are traversed
inside tasks after a single shuffle; larger ones use iterative joins distributed across the
cluster. Both strategies are exact, and neither limits the depth.

Edges have the columns ``repo_id``, ``node`` and ``target``.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewarden.operators.groups import RowsFunction, stream_groups
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import union_all
from changewarden.operators.skew import split_by_size
from changewarden.storage.scratch import materialize

MAX_IN_TASK_ROWS = 200_000
_NODE_KEY = ["repo_id", "node"]


def solve_per_repository(
    rows: DataFrame,
    output_ddl: str,
    in_task: RowsFunction,
    by_joins: Callable[[DataFrame], DataFrame],
    max_in_task_rows: int = MAX_IN_TASK_ROWS,
) -> DataFrame:
    """Process repositories of up to ``max_in_task_rows`` rows in tasks, and larger ones by joins.

    ``in_task`` maps one repository's rows to tuples matching ``output_ddl``. ``by_joins`` maps
    the rows of all large repositories to a DataFrame with ``repo_id`` and the same columns.
    """
    small_df, large_df = split_by_size(rows, "repo_id", max_in_task_rows)
    small_results = stream_groups(small_df, "repo_id", in_task, output_ddl)
    return (
        small_results
        if large_df is None
        else small_results.unionByName(by_joins(materialize(large_df)))
    )


def bfs_depths(
    start_nodes: Iterable, adjacency: Mapping, avoiding: Container = ()
) -> dict:
    """Return the minimum depth of each node reachable from ``start_nodes`` in a small graph."""
    depths = {start: 0 for start in start_nodes if start not in avoiding}
    queue = deque(depths)
    while queue:
        node = queue.popleft()
        for target in adjacency.get(node, ()):
            if target not in depths and target not in avoiding:
                depths[target] = depths[node] + 1
                queue.append(target)
    return depths


def bfs_by_joins(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the reachable nodes and their ``depth`` using a join-based breadth-first search.

    Columns of ``start_nodes`` other than ``repo_id`` and ``node`` identify independent traversals.
    """
    frontier = materialize(start_nodes.distinct().withColumn("depth", F.lit(0)))
    visited = [frontier]
    for depth in count(1):
        frontier = materialize(
            lookup_join(frontier, edges, _NODE_KEY, "inner")
            .withColumn("node", F.col("target"))
            .select(*start_nodes.columns)
            .distinct()
            .join(union_all(visited), start_nodes.columns, "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        if frontier.isEmpty():
            return union_all(visited)
        visited = _add_layer(visited, frontier)


def with_shortcut_edges(edges: DataFrame, chains: DataFrame) -> DataFrame:
    """Add shortcuts of 2, 4, 8, ... hops along ``chains``, which has at most one edge per node.

    Reachability is unchanged, but a chain of n nodes can be traversed in log n joins.
    """
    shortcuts = materialize(chains)
    layers = [edges]
    for _ in range(shortcuts.count().bit_length()):
        incoming = shortcuts.withColumnsRenamed({"target": "via"})
        outgoing = shortcuts.withColumnsRenamed({"node": "via"})
        shortcuts = materialize(
            lookup_join(incoming, outgoing, ["repo_id", "via"], "inner").drop("via")
        )
        if shortcuts.isEmpty():
            break
        layers.append(shortcuts)
    return materialize(union_all(layers))


def find_reachable(
    start_nodes: DataFrame, edges: DataFrame, max_in_task_rows: int = MAX_IN_TASK_ROWS
) -> DataFrame:
    """Return nodes reachable from each repository's start nodes, with their minimum ``depth``."""

    def in_task(rows: Iterator[dict]) -> Iterable[tuple]:
        return bfs_depths(*_nodes_and_targets(rows)).items()

    def by_joins(rows: DataFrame) -> DataFrame:
        return bfs_by_joins(*_nodes_and_edges(rows))

    output_ddl = f"node {dict(start_nodes.dtypes)['node']}, depth int"
    rows = start_nodes.unionByName(edges, allowMissingColumns=True)
    return solve_per_repository(rows, output_ddl, in_task, by_joins, max_in_task_rows)


def find_dfs_paths(
    start_nodes: DataFrame, edges: DataFrame, max_in_task_rows: int = MAX_IN_TASK_ROWS
) -> DataFrame:
    """Return each node visited by a depth-first search, with the path to it as ``route``.

    Each repository has one start node. Edges are followed in order of the integer column ``turn``.
    A path lists the ``turn`` values of its edges, so sorting by ``route`` gives DFS preorder.
    """
    output_ddl = f"node {dict(start_nodes.dtypes)['node']}, route array<bigint>"
    rows = start_nodes.unionByName(edges, allowMissingColumns=True)
    return solve_per_repository(
        rows, output_ddl, _dfs_paths_in_task, _dfs_paths_by_joins, max_in_task_rows
    )


def _dfs_paths_in_task(rows: Iterator[dict]) -> Iterable[tuple]:
    stack = []
    out_edges = defaultdict(list)
    paths = {}
    for row in rows:
        if row["target"] is None:
            stack.append((row["node"], []))
        else:
            out_edges[row["node"]].append((row["turn"], row["target"]))
    while stack:
        node, path = stack.pop()
        if node not in paths:
            paths[node] = path
            stack += [
                (target, [*path, rank])
                for rank, target in sorted(out_edges[node], reverse=True)
            ]
    return paths.items()


def _dfs_paths_by_joins(rows: DataFrame) -> DataFrame:
    """Extend paths until each node has its DFS path, the lexicographically smallest simple path."""
    start_nodes, edges = _nodes_and_edges(rows)
    initial_path = F.struct(
        F.array().cast("array<bigint>").alias("route"), F.array("node").alias("passed")
    )
    best_paths = materialize(
        start_nodes.select(
            *_NODE_KEY, initial_path.alias("way"), F.lit(True).alias("is_new")
        )
    )
    while not (frontier := best_paths.filter("is_new")).isEmpty():
        extended_path = F.struct(
            F.array_append("way.route", F.col("turn")).alias("route"),
            F.array_append("way.passed", F.col("target")).alias("passed"),
        )
        candidates = (
            lookup_join(frontier, edges, _NODE_KEY, "inner")
            .filter(~F.array_contains("way.passed", F.col("target")))
            .select("repo_id", "target", extended_path, "is_new")
        )
        min_path = F.min(F.struct("way", "is_new")).alias("least")
        paths = best_paths.withColumn("is_new", F.lit(False)).union(candidates)
        best_paths = materialize(
            paths.groupBy(*_NODE_KEY).agg(min_path).select(*_NODE_KEY, "least.*")
        )
    return best_paths.select(*_NODE_KEY, "way.route")


def dependency_levels(
    nodes: DataFrame, edges: DataFrame, max_in_task_rows: int = MAX_IN_TASK_ROWS
) -> DataFrame:
    """Return each node's topological ``level``: 0 with no targets, else their highest level plus 1.

    Edges must be distinct, with both endpoints in ``nodes``. Nodes that reach a cycle are omitted.
    """
    output_ddl = f"node {dict(nodes.dtypes)['node']}, level int"
    rows = nodes.unionByName(edges, allowMissingColumns=True)
    return solve_per_repository(
        rows, output_ddl, _levels_in_task, _levels_by_joins, max_in_task_rows
    )


def _levels_in_task(rows: Iterator[dict]) -> Iterator[tuple]:
    nodes, adjacency = _nodes_and_targets(rows)
    dependents = defaultdict(list)
    for node in nodes:
        for target in adjacency[node]:
            dependents[target].append(node)
    ready = deque((node, 0) for node in nodes if not adjacency[node])
    while ready:
        node, level = ready.popleft()
        yield node, level
        for dependent in dependents[node]:
            adjacency[dependent].remove(node)
            if not adjacency[dependent]:
                ready.append((dependent, level + 1))


def _levels_by_joins(rows: DataFrame) -> DataFrame:
    """Assign levels by repeatedly removing nodes with no dependencies left (Kahn's algorithm)."""
    candidates, edges = _nodes_and_edges(rows)
    levels = []
    for level in count():
        blocked = edges.select(*_NODE_KEY).distinct()
        ready = materialize(candidates.join(blocked, _NODE_KEY, "left_anti"))
        levels = _add_layer(levels, ready.withColumn("level", F.lit(level)))
        if ready.isEmpty():
            return union_all(levels)
        resolved = ready.withColumnRenamed("node", "target")
        candidates = (
            lookup_join(edges, resolved, resolved.columns, "left_semi")
            .select(*_NODE_KEY)
            .distinct()
        )
        edges = materialize(lookup_join(edges, resolved, resolved.columns, "left_anti"))


def _nodes_and_targets(rows: Iterator[dict]) -> tuple[list, defaultdict]:
    nodes, adjacency = [], defaultdict(set)
    for row in rows:
        if row["target"] is None:
            nodes.append(row["node"])
        else:
            adjacency[row["node"]].add(row["target"])
    return nodes, adjacency


def _nodes_and_edges(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_edge = F.col("target").isNotNull()
    return rows.filter(~is_edge).drop("target"), rows.filter(is_edge)


def _add_layer(layers: list[DataFrame], layer: DataFrame) -> list[DataFrame]:
    """Append a layer, periodically materializing the union to keep plans small at any depth."""
    layers = [*layers, layer]
    return layers if len(layers) < 8 else [materialize(union_all(layers))]
