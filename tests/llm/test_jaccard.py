"""Tests for the prefix-tree join and connected components against an all-pairs comparison."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from changewarden.llm.components import connected_components
from changewarden.llm.jaccard import Similarity, find_near_duplicates
from changewarden.llm.prefix_tree import PrefixTree
from tests.comparing import rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def shingle_set(text: str | None, size: int) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_jaccard(input_rows: list[tuple], similarity: Similarity) -> list[tuple]:
    sets = [shingle_set(text, similarity.words) for _, text in input_rows]
    ids = [doc_id for doc_id, _ in input_rows]
    valid_indices = [
        i for i, doc_id in enumerate(ids) if doc_id is not None and sets[i]
    ]
    degrees, roots = [0] * len(ids), {doc_id: doc_id for doc_id in ids}
    for i, j in ((i, j) for i in valid_indices for j in valid_indices if i != j):
        overlap = len(sets[i] & sets[j])
        if overlap >= similarity.ratio * (len(sets[i]) + len(sets[j]) - overlap):
            degrees[i] += 1
            root_pair = roots[ids[i]], roots[ids[j]]
            roots = {
                doc_id: min(root_pair) if root in root_pair else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles), roots[doc_id], degree)
        for doc_id, shingles, degree in zip(ids, sets, degrees)
    ]


def make_similar_texts() -> list[str]:
    """Generate near-duplicates, sliding windows, nested prefixes and texts sharing a passage."""
    rng = random.Random(3)
    base = generate_text(3, 400).split()
    near_duplicates = [
        " ".join(
            generate_text(n + i, 1) if rng.random() < 0.015 else w
            for i, w in enumerate(base[:90])
        )
        for n in range(70)
    ]
    windows = [" ".join(base[100 + 5 * n : 200 + 5 * n]) for n in range(30)]
    prefixes = [
        " ".join(f"W{n}" for n in range(num_words))
        for num_words in (19, 20, 23, 83, 87, 88, 103)
    ]
    shared_passage = [
        f"{generate_text(9, 60)} {generate_text(200 + n, 2 * n)}" for n in range(20)
    ]
    return [
        *near_duplicates,
        *windows,
        *prefixes,
        *shared_passage,
        "Two words",
        "two\nWORDS",
        "É",
        "é",
    ]


@pytest.mark.parametrize(
    "similarity",
    [Similarity(4, 0.85), Similarity(2, 0.5, counters=64, sets_per_block=8)],
)
def test_degrees_and_components_match_brute_force(session, similarity):
    input_rows = [
        *make_edge_case_rows(),
        *zip(random.Random(1).sample(range(10, 900), 200), make_similar_texts()),
    ]
    actual = rows(find_near_duplicates(documents(session, input_rows), similarity))
    assert sorted(actual, key=repr) == sorted(
        brute_force_jaccard(input_rows, similarity), key=repr
    )


def test_prefix_tree_matches_each_similar_pair_on_first_common_token():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(12, size=rng.integers(14))) for _ in range(150)]
    sizes = np.array(list(map(len, sets)))
    first_token_mask = np.arange(12) % 3 != 1
    matches = PrefixTree(sets, sizes).matches(
        sets, sizes, first_token_mask, Fraction(3, 5)
    )
    expected = [
        (i, j)
        for i, left in enumerate(map(set, sets))
        for j, right in enumerate(map(set, sets))
        if 5 * len(left & right) >= 3 * len(left | right) > 0
        and first_token_mask[min(left & right)]
    ]
    assert sorted((i, j) for i, neighbors in matches for j in neighbors) == expected


def test_long_path_with_shuffled_node_ids_forms_one_component(session):
    nodes = random.Random(5).sample(range(-5, 95), 100)
    edges_df = session.createDataFrame(
        [*zip(nodes, nodes[1:]), (200, None)], "a long, b long"
    )
    assert rows(connected_components(edges_df)) == [
        (node, -5) for node in range(-4, 95)
    ]
