"""Compute how many commits a run's head is ahead of each long-lived branch."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.operators.graphs import (
    MAX_IN_TASK_ROWS,
    bfs_depths,
    solve_per_repository,
    bfs_by_joins,
    with_shortcut_edges,
)
from changewarden.operators.joins import lookup_join
from changewarden.plans.branches.condensing import condense_commits
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize

# Long-lived branches, with the most likely base branch first.
BRANCHES = ("main", "master", "develop", "integration", "prod", "qa", "uat")
REMOTE_PREFIX = "origin/"

_REF_NAMES = [prefix + branch for branch in BRANCHES for prefix in (REMOTE_PREFIX, "")]
_COMMIT_KEY = ["repo_id", "node"]
_DISTANCE_SCHEMA = "head bigint, ref_name string, distance bigint"


def _extract_branch_name(ref_name: str) -> Column:
    return F.substring_index(ref_name, "/", -1).alias("branch")


def _get_branch_tips(git_commits: DataFrame) -> DataFrame:
    """Return each branch's tip commit, preferring the remote ref as the local one may be stale."""
    preference = F.struct(
        F.col("ref_name").startswith(REMOTE_PREFIX), "commit_id", "ref_name"
    )
    return (
        git_commits.select("repo_id", "commit_id", F.explode("refs").alias("ref_name"))
        .filter(F.col("ref_name").isin(_REF_NAMES))
        .groupBy("repo_id", _extract_branch_name("ref_name"))
        .agg(F.max(preference).alias("tip"))
        .select("repo_id", F.col("tip.commit_id").alias("node"), "tip.ref_name")
    )


def _first_parent_forest(heads: set, parents: dict) -> dict:
    """Map commits on the heads' first-parent chains to their children; roots are keyed by None."""
    children, visited = defaultdict(list), {None}
    for commit in heads:
        chain = set()
        while commit not in visited:
            chain.add(commit)
            first_parent = next(
                (parent for parent in parents[commit] if parent not in chain), None
            )
            children[first_parent].append(commit)
            commit = first_parent
        visited |= chain
    return children


def _count_ahead(
    heads: set, tips: dict, parents: dict, weights: dict
) -> Iterator[tuple]:
    """Yield the distance of each head from each branch tip that it shares history with.

    Traverses the first-parent forest depth-first, adding newly reachable commits at each step and
    removing them when backtracking. Shared history is traversed once rather than once per head.
    """
    branches_by_commit = defaultdict(list)
    for ref_name, tip in tips.items():
        for commit in bfs_depths([tip], parents):
            branches_by_commit[commit].append(ref_name)
    children = _first_parent_forest(heads, parents)
    reachable = set()
    stack = [(None, (), 0, Counter())]
    while stack:
        commit, new_commits, total, shared_counts = stack[-1]
        if not children.get(commit):
            reachable.difference_update(new_commits)
            stack.pop()
            continue
        child = children[commit].pop()
        new_commits = tuple(bfs_depths([child], parents, avoiding=reachable))
        reachable.update(new_commits)
        shared_counts = shared_counts.copy()
        for new_commit in new_commits:
            total += weights[new_commit]
            for name in branches_by_commit.get(new_commit, ()):
                shared_counts[name] += weights[new_commit]
        stack.append((child, new_commits, total, shared_counts))
        if child in heads:
            yield from (
                (child, name, total - count) for name, count in shared_counts.items()
            )


def _distances_in_task(rows: Iterator[dict]) -> Iterator[tuple]:
    parents, weights, tips, heads = {}, {}, {}, set()
    for row in rows:
        if row["parents"] is not None:
            parents[row["node"]], weights[row["node"]] = row["parents"], row["weight"]
        elif row["ref_name"] is not None:
            tips[row["ref_name"]] = row["node"]
        else:
            heads.add(row["node"])
    parents = {
        commit: [p for p in ids if p in parents] for commit, ids in parents.items()
    }
    return _count_ahead(heads & parents.keys(), tips, parents, weights)


def _distances_by_joins(rows: DataFrame) -> DataFrame:
    """Compute distances by tagging commits with their branches, then running BFS from the heads.

    A commit contained in every branch adds nothing to any distance, and neither do its ancestors,
    so the second traversal stops there and skips the common history.
    """
    commits = rows.filter(F.col("parents").isNotNull()).drop("ref_name")
    tips = rows.filter(F.col("ref_name").isNotNull()).select(*_COMMIT_KEY, "ref_name")
    heads = rows.filter(F.col("parents").isNull() & F.col("ref_name").isNull())
    heads = heads.join(commits, _COMMIT_KEY, "left_semi").select(
        *_COMMIT_KEY, F.col("node").alias("head")
    )

    valid_targets = commits.select("repo_id", F.col("node").alias("target"))
    parent_edges = commits.select(
        *_COMMIT_KEY, F.posexplode("parents").alias("place", "target")
    )
    parent_edges = materialize(
        lookup_join(parent_edges, valid_targets, valid_targets.columns, "left_semi")
    )
    edges = with_shortcut_edges(
        parent_edges.drop("place"), parent_edges.filter("place = 0").drop("place")
    )

    in_branches = F.collect_set("ref_name").alias("in_branches")
    membership = materialize(
        bfs_by_joins(tips, edges).groupBy(*_COMMIT_KEY).agg(in_branches)
    )
    branches = tips.groupBy("repo_id").agg(F.collect_set("ref_name").alias("ref_names"))
    common_commits = lookup_join(membership, branches, "repo_id").filter(
        F.size("in_branches") == F.size("ref_names")
    )
    reachable = bfs_by_joins(
        heads, lookup_join(edges, common_commits, _COMMIT_KEY, "left_anti")
    )
    reachable = lookup_join(
        reachable, commits.select(*_COMMIT_KEY, "weight"), _COMMIT_KEY
    )

    is_on_branch = F.array_contains("in_branches", F.col("ref_name"))
    return (
        lookup_join(
            lookup_join(reachable, membership, _COMMIT_KEY),
            branches,
            "repo_id",
            "inner",
        )
        .withColumn("ref_name", F.explode("ref_names"))
        .groupBy("repo_id", "head", "ref_name")
        .agg(
            F.sum("weight").alias("reached"),
            F.sum(F.when(is_on_branch, F.col("weight"))).alias("shared"),
        )
        .filter(F.col("shared") > 0)
        .withColumn("distance", F.col("reached") - F.col("shared"))
        .drop("reached", "shared")
    )


def _condense_and_solve(in_task_rows: int, rows: DataFrame) -> DataFrame:
    """Condense large commit graphs while they shrink enough; use joins only if they stay large."""
    condensed = materialize(condense_commits(rows, in_task_rows))
    if 4 * condensed.count() > 3 * rows.count():
        return solve_per_repository(
            condensed,
            _DISTANCE_SCHEMA,
            _distances_in_task,
            _distances_by_joins,
            in_task_rows,
        )
    return _solve_distances(condensed, in_task_rows)


def _solve_distances(rows: DataFrame, in_task_rows: int) -> DataFrame:
    solve_large = partial(_condense_and_solve, in_task_rows)
    return solve_per_repository(
        rows, _DISTANCE_SCHEMA, _distances_in_task, solve_large, in_task_rows
    )


def measure_distances(
    runs: DataFrame, git_commits: DataFrame, in_task_rows: int = MAX_IN_TASK_ROWS
) -> DataFrame:
    """Count the commits reachable only from the head, per run and branch with shared history."""
    run_heads = runs.select(
        "run_id", "repo_id", F.col("head_commit_id").alias("head")
    ).dropna()
    commits = git_commits.select(
        "repo_id",
        F.col("commit_id").alias("node"),
        F.array_compact(F.array("parent_id", "merge_parent_id")).alias("parents"),
        F.lit(1).cast("bigint").alias("weight"),
        F.unix_micros("committed_at").alias("time"),
    )
    heads = run_heads.select("repo_id", F.col("head").alias("node")).distinct()
    rows = commits.unionByName(_get_branch_tips(git_commits), True).unionByName(
        heads, True
    )
    distances = _solve_distances(rows, in_task_rows)
    return lookup_join(run_heads, distances, ["repo_id", "head"], "inner").select(
        "run_id", _extract_branch_name("ref_name"), "ref_name", "distance"
    )


def branch_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the commits by which each run's head is ahead of each long-lived branch."""
    catalog = Estate(spark, data_dir)
    return measure_distances(catalog.table("runs"), catalog.table("git_commits"))
