"""NumPy and Arrow helpers for the work inside a task.

Many short sequences are held as one flat array with *bounds*: sequence ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work on about this much text at a time, which bounds their memory whatever the batch size.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive sequences of these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its sequence."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)``."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each sequence; 0 for an empty one."""
    filled = bounds[:-1] < bounds[1:]
    totals = np.zeros(len(filled), values.dtype)
    totals[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities from logits, with one example in each column."""
    weights = logits - logits.max(axis=0)
    np.exp(weights, out=weights)
    weights /= weights.sum(axis=0)
    return weights


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings or binaries, with their bounds."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An array of binaries that shares the given bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def concat_segments(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """One binary for each sequence of binaries."""
    data, offsets = flatten_bytes(values)
    return to_binary_array(data, offsets[bounds])


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut strings, binaries or their lengths into runs of whole values of about ``size`` bytes."""
    lengths = values if pa.types.is_integer(values.type) else pc.binary_length(values)
    starts = lengths_to_offsets(lengths.to_numpy())[:-1] // size
    firsts = np.flatnonzero(np.diff(starts, prepend=-1)).tolist()
    return (slice(*ends) for ends in pairwise([*firsts, len(values)]))
