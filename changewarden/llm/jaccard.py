"""Exact Jaccard similarity self-join on word shingles, implemented as a prefix-tree join.

1. Sort shingles in a global order, rarest first. Two sets can only reach the threshold if their
   first common shingles fall within a short prefix of both (prefix filtering).
2. Assign each shingle that could be the first common one of distinct sets to a *group*, keyed by
   one of those sets. Near duplicates share most of their prefix, so each set is in few groups.
3. Split each group into blocks of bounded size. For each block pair, a task builds a prefix tree
   from one and probes it with the other. A pair of sets is counted only in the group of its first
   common shingle.
4. Tasks return counts and a spanning forest instead of pairs, and the forests are merged into
   connected components.

Texts are never shuffled, and identical sets are deduplicated before the join.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewarden.errors import UsageError
from changewarden.llm.components import connected_components
from changewarden.llm.frames import (
    select_id_and_text,
    map_slices,
    select_one_row_per_key,
    stage,
    sanitize_text,
)
from changewarden.llm.key_filter import KeyFilter
from changewarden.llm.prefix_tree import PrefixTree
from changewarden.llm.shingle_order import ShingleOrder
from changewarden.operators.joins import lookup_join


@dataclass(frozen=True)
class Similarity:
    """Match settings: the shingle size in ``words`` and the inclusive Jaccard ``threshold``.

    The other settings limit memory per task and do not affect the result.
    """

    words: int = 5
    threshold: float = 0.8
    counters: int = 1 << 20
    sets_per_block: int = 512
    shingles_per_block: int = 1 << 20

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise UsageError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def prefixes(self, sets: list[np.ndarray]) -> list[np.ndarray]:
        """Return each set's prefix: as many shingles as a matching set may lack, plus a margin."""
        num, denom = self.ratio.as_integer_ratio()
        return [
            keys[: len(keys) * (denom - num) // denom + _margin(len(keys))]
            for keys in sets
        ]

    def leads(
        self, sets: list[np.ndarray], shared_filter: KeyFilter
    ) -> list[np.ndarray]:
        """Return each set's leads: shingles that could be its first in common with a matching set.

        The prefixes of matching sets overlap by at least the smaller set's margin, so that many
        shared shingles must remain from a lead onward. A set that shares only a line or two has no
        leads.
        """
        num, denom = self.ratio.as_integer_ratio()
        shared = [
            prefix[shared_filter.may_hold(prefix)] for prefix in self.prefixes(sets)
        ]
        margins = [_margin(len(keys) * num // denom) for keys in sets]
        return [
            keys[: max(0, len(keys) - margin + 1)]
            for keys, margin in zip(shared, margins)
        ]


def _margin(size: int) -> int:
    return 1 + size // 20


def _find_shared_shingles(
    texts: DataFrame, order: ShingleOrder, similarity: Similarity
) -> DataFrame:
    """Return each ``shingle`` that occurs in the prefixes of at least two distinct sets."""

    def extract_prefixes(batches):
        for batch in batches:
            sets = order.sets(batch["text"])
            hashes = np.array(
                [xxhash.xxh3_64_intdigest(keys) for keys in sets], np.uint64
            )
            prefixes = similarity.prefixes(sets)
            yield np.concatenate(prefixes), hashes.view(np.int64).repeat(
                list(map(len, prefixes))
            )

    return (
        map_slices(texts.select("text"), extract_prefixes, "shingle long, tag long")
        .groupBy("shingle")
        .agg((F.min("tag") != F.max("tag")).alias("is_shared"))
        .filter("is_shared")
        .select("shingle")
    )


def _build_set_profiles(
    texts: DataFrame,
    order: ShingleOrder,
    similarity: Similarity,
    shared_filter: KeyFilter,
) -> DataFrame:
    """Summarize each row's shingle set, including the full set only if it has leads."""

    def profile_batches(batches):
        for batch in batches:
            sets = order.sets(batch["text"])
            leads = similarity.leads(sets, shared_filter)
            yield (
                batch["doc_id"],
                batch["checksum"],
                [xxhash.xxh3_128_digest(keys) for keys in sets],
                [len(keys) for keys in sets],
                [set_leads if len(set_leads) else None for set_leads in leads],
                [
                    keys if len(set_leads) else None
                    for keys, set_leads in zip(sets, leads)
                ],
            )

    schema = (
        "doc_id long, checksum long, digest binary, n_shingles long, "
        "leads array<long>, shingles array<long>"
    )
    return map_slices(
        texts.withColumn("checksum", F.xxhash64("text")), profile_batches, schema
    )


def _assign_block_pairs(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Replicate each set to every block pair (``low``, ``high``) that includes its block."""
    leads = sets.select("digest", "n_shingles", F.explode("leads").alias("shingle"))
    shingle_groups = (
        leads.groupBy("shingle")
        .agg(F.min(F.xxhash64("digest")).alias("group"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    members = stage(
        lookup_join(leads, shingle_groups, "shingle", "inner")
        .groupBy("group", "digest", "n_shingles")
        .agg(F.collect_list("shingle").alias("openers"))
    )
    required_blocks = F.greatest(
        F.count("*") / similarity.sets_per_block,
        F.least(F.sum("n_shingles") / similarity.shingles_per_block, F.count("*")),
    )
    block_counts = members.groupBy("group").agg(F.ceil(required_blocks).alias("blocks"))
    assignments = (
        lookup_join(members, block_counts, "group", "inner")
        .join(sets.select("digest", "set_id", "copies", "shingles"), "digest")
        .withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    return assignments.select(
        "group",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        *("block", "digest", "set_id", "copies", "openers", "shingles"),
    )


def _block_adjacency_matrix(rows: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return the symmetric adjacency matrix of matching sets in a block pair."""
    block = rows["block"].to_numpy()
    indexed, probes = (
        np.flatnonzero(block == rows[side][0].as_py()) for side in ("low", "high")
    )
    shingles = rows["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    keys, inverse, counts = np.unique(
        shingles.flatten(), return_inverse=True, return_counts=True
    )
    # A shingle unique to one set adds to its size but never to an overlap, so omit it from paths.
    is_shared = counts > 1
    token_ids = np.cumsum(is_shared) - 1
    paths = [
        token_ids[path[is_shared[path]]]
        for path in np.split(inverse, sizes.cumsum()[:-1])
    ]
    is_lead = np.zeros(len(keys), bool)
    is_lead[keys.searchsorted(rows["openers"].combine_chunks().flatten())] = True

    tree = PrefixTree([paths[member] for member in indexed], sizes[indexed])
    probe_paths = [paths[member] for member in probes]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    for set_idx, matched in tree.matches(
        probe_paths, sizes[probes], is_lead[is_shared], threshold
    ):
        adjacency[indexed[set_idx], probes[matched]] = True
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _build_spanning_forest(rows: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Return each matched set's count of matching rows and the minimum ID reachable in ``rows``."""
    ids = rows["set_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in ids.argsort():
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    link_counts = adjacency @ copies
    columns = {
        "digest": rows["digest"],
        "set_id": ids,
        "root": roots,
        "links": link_counts,
    }
    return pa.table(columns).filter(link_counts > 0)


def _flag_duplicates(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = select_id_and_text(docs)
    order = ShingleOrder.of(texts, similarity.words, similarity.counters)
    shared = stage(_find_shared_shingles(texts, order, similarity))
    profiles = stage(
        _build_set_profiles(texts, order, similarity, KeyFilter.of(shared, "shingle"))
    )

    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    eligible = profiles.filter(is_eligible)
    aggs = F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    candidates = (
        eligible.filter(F.col("leads").isNotNull())
        .groupBy("digest")
        .agg(
            *aggs,
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "leads", "shingles")
            ),
        )
    )
    threshold = similarity.ratio

    def join_blocks(rows: pa.Table) -> pa.Table:
        return _build_spanning_forest(rows, _block_adjacency_matrix(rows, threshold))

    forest = stage(
        _assign_block_pairs(candidates, similarity)
        .groupBy("group", "low", "high")
        .applyInArrow(join_blocks, "digest binary, set_id long, root long, links long")
    )
    exact_links = eligible.select(
        "digest", F.col("doc_id").alias("set_id"), F.lit(1).alias("links")
    )
    matched_sets = (
        exact_links.unionByName(forest.drop("root"))
        .groupBy("digest")
        .agg(F.min("set_id").alias("set_id"), (F.sum("links") - 1).alias("n_links"))
        .filter("n_links > 0")
    )
    rows = stage(
        lookup_join(profiles.drop("leads", "shingles"), matched_sets, "digest")
    )
    edges = forest.select("set_id", "root").union(rows.select("doc_id", "set_id"))
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return rows.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce(F.when(is_eligible, F.col("n_links")), F.lit(0)).alias("n_links"),
        "checksum",
    )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Match documents with similar shingle sets and group them into connected components.

    Words are split on ASCII whitespace and compared with A-Z lowercased. Shingles are compared by
    56-bit hashes. For every row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum
    ID in its component) and ``n_links`` (the number of other rows it matches).

    A text shorter than the shingle size forms one shingle. A null or empty text has no shingles and
    matches nothing. Long texts are not truncated. A row with a null ID matches nothing and has no
    component. Rows that share an ID each get a result and belong to the same component. Other
    columns are ignored, and empty input produces empty output.
    """
    return _flag_duplicates(docs, similarity).drop("checksum")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum ID in each ``find_near_duplicates`` component.

    Columns are unchanged. If several rows share that ID, one is kept. Rows with a null ID are
    deduplicated by text.
    """
    roots = _flag_duplicates(docs, similarity).filter("doc_id <=> component_id")
    null_id_checksum = F.when(F.col("doc_id").isNull(), F.col("checksum")).alias(
        "nameless_text"
    )
    keys_to_keep = roots.groupBy("doc_id", null_id_checksum).agg(
        F.min("checksum").alias("checksum")
    )
    return select_one_row_per_key(docs, sanitize_text(), keys_to_keep)
