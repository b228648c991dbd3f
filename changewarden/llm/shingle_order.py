"""A global ordering of the word shingles in a corpus, rarest first.

Prefix filtering is exact under any ordering. Putting rare shingles first makes it selective by
keeping boilerplate and common phrases out of the prefixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from changewarden.llm.arrays import lengths_to_offsets
from changewarden.llm.frames import sum_task_vectors
from changewarden.llm.words import NON_WHITESPACE, Words

_HASH_BITS = 56
_REPEAT_LEVELS, _WORD_LEVELS = 8, 16


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), NON_WHITESPACE)


def _hash_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return ((hashes >> 32) * len(table) >> 32).view(np.int64)


@dataclass(frozen=True)
class ShingleOrder:
    """Maps shingles to keys that sort by shingle frequency, then by word frequency."""

    size: int
    repeat_level: np.ndarray
    commonness: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, size: int, n_counters: int) -> "ShingleOrder":
        """Build the ordering by counting all shingles and words in fixed-size hash tables."""
        vector_size = n_counters + n_counters // 4

        def count_partition(batches: Iterator[pa.Array]) -> np.ndarray:
            counts = np.zeros(vector_size, np.int64)
            for words in map(_tokenize, batches):
                hash_arrays = (words.shingles(size).hashes, words.hashes)
                for table, hashes in zip(np.split(counts, [n_counters]), hash_arrays):
                    np.add.at(table, _hash_slots(hashes, table), 1)
            return counts

        shingle_counts, word_counts = np.split(
            sum_task_vectors(docs, vector_size, count_partition), [n_counters]
        )
        # Only counts well above the hash collision noise indicate a repeated shingle.
        baseline = np.median(shingle_counts)
        excess = np.maximum(shingle_counts - baseline - 4 * np.sqrt(baseline + 1), 1)
        repeat_level = np.minimum(np.ceil(np.log2(excess) / 3), _REPEAT_LEVELS - 1)
        freq_scores = np.log1p(word_counts - word_counts.min())
        freq_scores *= 255 / max(freq_scores.max(), 1)
        return cls(size, repeat_level.astype(np.uint8), freq_scores.astype(np.uint8))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle keys in ascending order."""
        words = _tokenize(texts)
        shingles = words.shingles(self.size)
        prefix_sums = lengths_to_offsets(
            self.commonness[_hash_slots(words.hashes, self.commonness)]
        )
        freq_scores = (
            prefix_sums[shingles.firsts + shingles.widths]
            - prefix_sums[shingles.firsts]
        )
        level = freq_scores * _WORD_LEVELS // (256 * self.size)
        level += (
            self.repeat_level[_hash_slots(shingles.hashes, self.repeat_level)]
            * _WORD_LEVELS
        )
        keys = (
            level << _HASH_BITS | shingles.hashes.view(np.int64) & (1 << _HASH_BITS) - 1
        )
        for start, end in pairwise(shingles.bounds.tolist()):
            keys[start:end].sort()
        is_new = np.append(np.diff(keys, prepend=-1) != 0, True)
        is_new[shingles.bounds] = True
        distinct_idx = np.flatnonzero(is_new[:-1])
        return np.split(
            keys[distinct_idx], distinct_idx.searchsorted(shingles.bounds[1:-1])
        )
