"""A prefix tree over ordered sets for batched Jaccard similarity search."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from changewarden.llm.arrays import lengths_to_offsets, segment_ids

# Probes traverse the tree in batches, sized to fit a token-by-probe matrix of this many cells.
_MAX_CELLS = 1 << 24


@dataclass
class _Node:
    """A non-branching run of tokens, with pruning bounds for all sets in its subtree."""

    run: np.ndarray
    longest_rest: int
    smallest_size: int
    ending: list[int]
    children: list["_Node"] = field(default_factory=list)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


class PrefixTree:
    """Indexes each set as a path of ascending token IDs.

    A path may omit tokens that appear in no probe; ``sizes`` holds the full set sizes.
    """

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray):
        self._sizes = sizes
        self._roots: list[_Node] = []
        sorted_indices = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        stack = [(self._roots, sorted_indices, 0)]
        while stack:
            siblings, members, depth = stack.pop()
            branches = defaultdict(list)
            for member in members:
                if len(paths[member]) > depth:
                    branches[paths[member][depth]].append(member)
            for branch in branches.values():
                end = _common_prefix_length(paths[branch[0]], paths[branch[-1]])
                node = _Node(
                    run=paths[branch[0]][depth:end],
                    longest_rest=max(len(paths[member]) for member in branch) - end,
                    smallest_size=sizes[branch].min(),
                    ending=[member for member in branch if len(paths[member]) == end],
                )
                siblings.append(node)
                stack.append((node.children, branch, end))

    def matches(
        self,
        paths: list[np.ndarray],
        sizes: np.ndarray,
        is_lead: np.ndarray,
        threshold: Fraction,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, probe indices) pairs whose Jaccard similarity meets the threshold.

        ``is_lead`` is a per-token mask: a pair counts only if its first common token is marked.
        """
        batch_size = max(1, _MAX_CELLS // max(1, len(is_lead)))
        for start in range(0, len(paths), batch_size):
            batch = slice(start, start + batch_size)
            for set_idx, probes in self._descend(
                paths[batch], sizes[batch], is_lead, threshold
            ):
                yield set_idx, start + probes

    def _descend(
        self, paths, sizes, is_lead, threshold
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the tree with a batch of probes, reusing each node's overlap for its subtree."""
        bounds = lengths_to_offsets([len(path) for path in paths])
        tokens = np.concatenate(paths)
        probe_ids = segment_ids(bounds)
        membership = np.zeros((len(is_lead), len(paths)), bool)
        membership[tokens, probe_ids] = True
        sorted_keys = probe_ids * len(is_lead) + tokens
        # Jaccard similarity reaches n / d when the overlap is n / (n + d) of the summed set sizes.
        num = threshold.numerator
        denom = threshold.numerator + threshold.denominator

        all_probes = np.arange(len(paths))
        stack = [(node, all_probes, np.zeros_like(all_probes)) for node in self._roots]
        while stack:
            node, probes, overlap = stack.pop()
            hits = membership[node.run][:, probes]
            first_hit_not_lead = (overlap == 0) & ~is_lead[
                node.run[hits.argmax(axis=0)]
            ]
            overlap = overlap + hits.sum(axis=0)
            suffix_start = sorted_keys.searchsorted(
                probes * len(is_lead) + node.run[-1], "right"
            )
            max_overlap = overlap + np.minimum(
                bounds[probes + 1] - suffix_start, node.longest_rest
            )
            is_candidate = max_overlap * denom >= num * (
                sizes[probes] + node.smallest_size
            )
            is_candidate &= ~(first_hit_not_lead & (overlap > 0))
            probes, overlap = probes[is_candidate], overlap[is_candidate]
            if len(probes):
                for set_idx in node.ending:
                    total_size = sizes[probes] + self._sizes[set_idx]
                    yield set_idx, probes[overlap * denom >= num * total_size]
                stack += [(child, probes, overlap) for child in node.children]
