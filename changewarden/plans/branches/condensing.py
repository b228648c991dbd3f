"""Condense a commit graph while preserving the number of commits reachable from each head or tip.

History is split into blocks by time. A block's entry points are heads, tips and parents of commits
in other blocks. Commits reachable from exactly the same entry points are always reached together,
so they merge into one node weighted by their count. Clock skew only reduces the compression.
"""

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewarden.operators.sequences import Sequences
from changewarden.storage.scratch import materialize

# Each commit stores one bit per entry point, so a block's bitmasks take at most this squared in bits.
_MAX_BLOCK_SIZE = 16_384
_COMMIT_KEY = ["repo_id", "node"]
_COLUMNS = [*_COMMIT_KEY, "parents", "weight", "time"]


def _find_representatives(commits: dict[int, dict]) -> dict[int, int | None]:
    """Map each commit to the newest one reachable from the same entry points, or None if unreachable.

    Commits in a cycle, and their ancestors, are their own representatives.
    """
    child_counts = Counter(
        parent for commit in commits.values() for parent in commit["parents"]
    )
    entry_points = (node for node, commit in commits.items() if commit["is_entry"])
    entry_masks = defaultdict(
        int, {node: 1 << bit for bit, node in enumerate(entry_points)}
    )
    representatives = {node: node for node in commits}
    representative_by_mask = {0: None}
    ready = [node for node in commits if not child_counts[node]]
    while ready:
        node = ready.pop()
        representatives[node] = representative_by_mask.setdefault(
            entry_masks[node], node
        )
        for parent in filter(commits.__contains__, commits[node]["parents"]):
            entry_masks[parent] |= entry_masks[node]
            child_counts[parent] -= 1
            if not child_counts[parent]:
                ready.append(parent)
    return representatives


def _condense_block(block: pa.Table) -> pa.Table:
    commits = {commit["node"]: commit for commit in block.to_pylist()}
    representatives = _find_representatives(commits)
    groups = defaultdict(list)
    for node, representative in representatives.items():
        groups[representative].append(commits[node])
    groups.pop(None, None)
    condensed = []
    for representative, members in groups.items():
        mapped_parents = (
            representatives.get(parent, parent)
            for commit in members
            for parent in commit["parents"]
        )
        parents = [
            parent
            for parent in dict.fromkeys(mapped_parents)
            if parent != representative
        ]
        weight = sum(commit["weight"] for commit in members)
        condensed.append(
            commits[representative] | {"parents": parents, "weight": weight}
        )
    return pa.Table.from_pylist(condensed, block.select(_COLUMNS).schema)


def condense_commits(df: DataFrame, block_size: int) -> DataFrame:
    """Condense the commit rows (non-null ``parents``). Other rows identify nodes to preserve."""
    is_commit = F.col("parents").isNotNull()
    commits = df.filter(is_commit).select(*_COLUMNS)
    pinned_nodes = df.filter(~is_commit)
    ranked_commits = Sequences.ordered(
        commits, ["repo_id"], ["time", "node"]
    ).with_position("place")
    block_id = F.floor(F.col("place") / min(block_size, _MAX_BLOCK_SIZE))
    commits_with_block = materialize(
        ranked_commits.select(*_COLUMNS, block_id.alias("block"))
    )
    parent_refs = commits_with_block.select(
        "repo_id", F.explode("parents").alias("node"), "block"
    )
    referencing_blocks = (
        parent_refs.union(pinned_nodes.select(*_COMMIT_KEY, F.lit(-1)))
        .groupBy(*_COMMIT_KEY)
        .agg(F.min("block").alias("first"), F.max("block").alias("last"))
    )
    is_entry = (F.col("first") != F.col("block")) | (F.col("last") != F.col("block"))
    return (
        commits_with_block.join(referencing_blocks, _COMMIT_KEY, "left")
        .select(*_COLUMNS, "block", is_entry.alias("is_entry"))
        .groupBy("repo_id", "block")
        .applyInArrow(_condense_block, commits_with_block.drop("block").schema)
        .unionByName(pinned_nodes, allowMissingColumns=True)
    )
