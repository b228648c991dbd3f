"""A Bloom filter, built with Spark and probed in tasks, to prune non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each key sets five bits in one word. Its low bits select the positions, its higher bits the word.
_SHIFTS = range(0, 30, 6)


@dataclass(frozen=True)
class KeyFilter:
    """Bloom filter with no false negatives. Exceeding its capacity only adds false positives."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: str, max_bytes: int = 64 << 20) -> "KeyFilter":
        """Build a filter from a column of hashes, which must be non-negative."""
        words = np.zeros(min(df.count() + 1, max_bytes // 8), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in _SHIFTS
        )
        word_masks = (
            df.groupBy((F.shiftright(key, _SHIFTS.stop) % len(words)).alias("word"))
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely absent."""
        words = self.words[(keys >> _SHIFTS.stop) % len(self.words)]
        bit_positions = keys >> np.array(_SHIFTS)[:, None] & 63
        return (words >> bit_positions & 1).all(axis=0)
