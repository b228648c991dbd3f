"""Detect license notices anywhere in a text using MinHash LSH over sliding windows.

Templates are indexed by length. For templates of up to ``stride`` shingles, the text is scanned
with windows of twice that length, starting every ``stride`` shingles, so that any notice fits
entirely within one window. The LSH bands of a window's MinHash signature retrieve candidate
templates, which are then verified by exact shingle containment. The scan needs no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from changewarden.errors import UsageError
from changewarden.llm.arrays import mix64, concat_ranges
from changewarden.llm.frames import apply_text_udf
from changewarden.llm.license_templates import TEMPLATES, LicenseTemplate
from changewarden.llm.words import LETTERS_AND_DIGITS, Shingles, Words, normalize_texts

# The shortest notices have three words.
SHINGLE_WORDS = 3
# Limit the total template size because the index is shipped to every task.
MAX_TEMPLATE_BYTES = 4 << 20

_ROWS_PER_BAND = 2
_SLOT_BITS = 20
_MATCH_SCHEMA = "struct<license: string, terms: string, containment: double, start: long, end: long>"


def required_band_count(similarity: float, miss_probability: float) -> int:
    """Return the LSH band count needed to meet ``miss_probability`` at this Jaccard similarity."""
    band_collision_prob = min(similarity**_ROWS_PER_BAND, 0.5)
    return math.ceil(math.log(miss_probability) / math.log1p(-band_collision_prob))


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)


class _Match(NamedTuple):
    """A template match, sorting weakest first. The span is an inclusive range of shingles."""

    containment: float
    size: int
    template: int
    first: int
    last: int


class _WindowIndex:
    """MinHash LSH index of the templates that share a window size."""

    def __init__(
        self,
        sets: dict[int, np.ndarray],
        stride: int,
        containment: float,
        miss_probability: float,
    ):
        self._sets, self._stride = sets, stride
        self._needed = {
            n: math.ceil(containment * len(keys) - 1e-9) for n, keys in sets.items()
        }
        # In the worst case, a matching window has only the minimum overlap with its template.
        min_similarity = min(
            overlap / (2 * stride + len(sets[n]) - overlap)
            for n, overlap in self._needed.items()
        )
        bands = required_band_count(min_similarity, miss_probability)
        self._seeds = mix64(np.arange(1, 1 + bands * _ROWS_PER_BAND, dtype=np.uint64))
        keys = np.concatenate([self._band_keys(shingles) for shingles in sets.values()])
        order = keys.argsort()
        self._keys = keys[order]
        self._templates = np.repeat(list(sets), bands)[order]
        self._known = np.concatenate(list(sets.values()))

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        signature = mix64(shingles[:, None] ^ self._seeds).min(axis=0)
        return mix64(signature).reshape(-1, _ROWS_PER_BAND).sum(axis=1)

    def _retrieve(self, window: np.ndarray) -> set[int]:
        keys = self._band_keys(window)
        starts, ends = (
            self._keys.searchsorted(keys, side) for side in ("left", "right")
        )
        return set(self._templates[concat_ranges(starts, ends - starts)].tolist())

    def _windows(self, shingles: Shingles, candidates: np.ndarray) -> np.ndarray:
        """Return window start offsets, skipping windows with too few template shingles to match."""
        positions = candidates[np.isin(shingles.hashes[candidates], self._known)]
        text_starts = shingles.bounds[
            shingles.bounds.searchsorted(positions, side="right") - 1
        ]
        aligned = positions - (positions - text_starts) % self._stride
        covering_starts = np.append(
            aligned, aligned[aligned > text_starts] - self._stride
        )
        starts, counts = np.unique(covering_starts, return_counts=True)
        return starts[counts >= min(self._needed.values())]

    def search(
        self, shingles: Shingles, candidates: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        """Yield a (text index, match) pair for each verified match."""
        for start in self._windows(shingles, candidates).tolist():
            text_idx = shingles.bounds.searchsorted(start, side="right") - 1
            end = min(start + 2 * self._stride, shingles.bounds[text_idx + 1])
            window = shingles.hashes[start:end]
            for template in self._retrieve(window):
                keys = self._sets[template]
                hits = window[:, None] == keys
                if (overlap := hits.any(axis=0).sum()) >= self._needed[template]:
                    positions = start + hits.argmax(axis=0)[hits.any(axis=0)]
                    span = positions.min(), positions.max()
                    yield text_idx, _Match(
                        overlap / len(keys), len(keys), template, *span
                    )


def _resolve_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    """Return disjoint matches in text order, preferring higher containment, then template size."""
    selected, covered = [], set()
    for match in sorted(matches, reverse=True):
        span = range(match.first, match.last + 1)
        if covered.isdisjoint(span):
            selected.append(match)
            covered.update(span)
    return sorted(selected, key=lambda match: match.first)


def _character_offsets(
    data: bytes, start: int, byte_offsets: list[int]
) -> dict[int, int]:
    """Map UTF-8 byte offsets to character offsets relative to byte ``start``."""
    char_offsets, char_count = {}, 0
    for offset in sorted(byte_offsets):
        char_count += len(data[start:offset].decode())
        char_offsets[offset], start = char_count, offset
    return char_offsets


class LicenseScanner:
    """Scans texts against an index of license templates.

    A window matches a template if it contains at least the fraction ``containment`` of the
    template's shingles. The LSH band count keeps the false negative rate for such windows at or
    below ``miss_probability``.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        containment: float = 0.8,
        miss_probability: float = 1e-6,
    ):
        wordings = pa.array([template.wording for template in templates], pa.string())
        if wordings.nbytes > MAX_TEMPLATE_BYTES:
            raise UsageError(
                f"a scanner takes up to {MAX_TEMPLATE_BYTES} bytes of templates"
            )
        words = Words(normalize_texts(wordings), LETTERS_AND_DIGITS)
        if (np.diff(words.bounds) < SHINGLE_WORDS).any():
            raise UsageError(f"a template needs at least {SHINGLE_WORDS} words")
        shingles = words.shingles(SHINGLE_WORDS)
        by_stride = defaultdict(dict)
        for template_idx, keys in enumerate(
            np.split(shingles.hashes, shingles.bounds[1:])[:-1]
        ):
            by_stride[1 << (len(keys) - 1).bit_length()][template_idx] = np.unique(keys)
        self._templates = list(templates)
        self._indexes = [
            _WindowIndex(sets, stride, containment, miss_probability)
            for stride, sets in by_stride.items()
        ]
        self._is_suspect = np.zeros(1 << _SLOT_BITS, bool)
        self._is_suspect[_hash_slots(shingles.hashes)] = True

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the license notices found in each text."""
        words = Words(normalize_texts(texts), LETTERS_AND_DIGITS)
        shingles = words.shingles(SHINGLE_WORDS)
        candidates = np.flatnonzero(self._is_suspect[_hash_slots(shingles.hashes)])
        matches_by_text = defaultdict(set)
        for index in self._indexes:
            for text_idx, match in index.search(shingles, candidates):
                matches_by_text[text_idx].add(match)

        notices = [[] for _ in range(len(texts))]
        for text_idx, matches in matches_by_text.items():
            best = _resolve_overlapping_matches(matches)
            first_words = shingles.firsts[[match.first for match in best]]
            last_words = (
                shingles.firsts[[match.last for match in best]] + SHINGLE_WORDS - 1
            )
            starts, ends = (
                words.starts[first_words],
                words.starts[last_words] + words.lengths[last_words],
            )
            offsets = _character_offsets(
                words.data, words.text_starts[text_idx], [*starts, *ends]
            )
            notices[text_idx] = [
                (
                    *self._templates[hit.template][:2],
                    hit.containment,
                    offsets[start],
                    offsets[end],
                )
                for hit, start, end in zip(best, starts, ends)
            ]
        return notices


def find_license_notices(
    text: Column | str, scanner: LicenseScanner | None = None
) -> Column:
    """Return an array of the license notices in a text, in order of appearance.

    Each notice has ``license``, ``terms``, ``containment``, ``start`` and ``end``. Matching ignores
    case, punctuation and line breaks. Spans are zero-based character offsets with an exclusive end.
    Overlaps are resolved by higher containment, then the longer template, then the later template.
    A null or empty text gives an empty array, long texts are scanned in full, and identical texts
    get identical results.
    """
    return apply_text_udf(
        text, f"array<{_MATCH_SCHEMA}>", (scanner or LicenseScanner()).scan
    )
