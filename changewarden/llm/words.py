"""Vectorized tokenization and word hashing that avoids creating a Python object per word."""

import string
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from changewarden.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    concat_ranges,
)


def _build_byte_classes(word_characters: str, other: int) -> bytes:
    """Build a byte-to-class table. A word is a run of same-class bytes; class 0 is a delimiter."""
    char_classes = dict.fromkeys(string.whitespace, 0) | dict.fromkeys(
        word_characters, 1
    )
    return bytes(
        char_classes.get(chr(byte), other) if byte < 128 else 1 for byte in range(256)
    )


NON_WHITESPACE = _build_byte_classes("", other=1)
LETTERS = _build_byte_classes(string.ascii_letters, other=0)
LETTERS_AND_DIGITS = _build_byte_classes(string.ascii_letters + string.digits, other=0)
WORDS_AND_PUNCTUATION = _build_byte_classes(
    string.ascii_letters + string.digits, other=2
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 48


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII symbols with spaces, preserving character offsets."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    )


def short_hashes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int, seed
) -> np.ndarray:
    """Hash up to eight bytes at each start offset. ``data`` must end with eight padding bytes."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return mix64(uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)] ^ seed)


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of any length to 64 bits. ``data`` must end with eight padding bytes."""
    hashes = short_hashes(
        data, starts, lengths, lengths.astype(np.uint64) * _MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = short_hashes(
            data, starts[pending] + offset, remaining_bytes, hashes[pending]
        )
        pending = pending[remaining_bytes > 8]
    for index, start, length in zip(pending, starts[pending], lengths[pending]):
        hashes[index] = xxhash.xxh3_64_intdigest(data[start : start + length])
    return hashes


class Shingles(NamedTuple):
    """Word n-grams: their hashes, first-word indices and lengths, plus per-text offsets."""

    hashes: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    bounds: np.ndarray


class Words:
    """Tokenized texts stored as byte spans of ``data``; ``bounds`` holds per-text word offsets."""

    def __init__(self, texts: pa.Array, byte_classes: bytes):
        padded_texts = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        data, offsets = flatten_bytes(padded_texts)
        self.data = data.tobytes() + b" " * 8
        class_ids = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        start_indices = np.flatnonzero(class_ids[boundaries] != 0)
        self.starts = boundaries[start_indices]
        self.lengths = boundaries[start_indices + 1] - self.starts
        self.bounds = np.searchsorted(self.starts, offsets)
        self.text_starts = offsets[:-1] + 1

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        return span_hashes(self.data, self.starts, self.lengths)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one occurrence of each distinct word, and the inverse indices."""
        inverse, unique_hashes = pd.factorize(self.hashes)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[inverse] = np.arange(len(self))
        return unique_indices, inverse

    def shingles(self, size: int) -> Shingles:
        """Return each text's shingles of ``size`` words. A shorter text forms a single shingle."""
        word_counts = np.diff(self.bounds)
        widths = np.minimum(word_counts, size)
        shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        remaining_words = np.repeat(self.bounds[1:], word_counts) - np.arange(len(self))
        rolling_hashes = self.hashes.copy()
        for step in range(1, size):
            extended = rolling_hashes[:-step] * _MULTIPLIER + self.hashes[step:]
            np.copyto(
                rolling_hashes[:-step], extended, where=remaining_words[:-step] > step
            )
        return Shingles(
            mix64(rolling_hashes[starts]),
            starts,
            np.repeat(widths, shingle_counts),
            lengths_to_offsets(shingle_counts),
        )
