"""NumPy helpers for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mix that diffuses each input bit across the whole word."""
    values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    values = (values ^ (values >> 29)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(vectors))
    return values.reshape(len(vectors), len(values) // len(vectors))


class KeySet:
    """A set of sorted 64-bit keys, optimized for batch lookups with a low hit rate."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self._shift = 64 - min(len(keys).bit_length() + 6, 24)
        self._occupied = np.zeros(2 ** (64 - self._shift), bool)
        self._occupied[self._slots(keys)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in `values` and their corresponding indices in `keys`."""
        candidate_indices = np.flatnonzero(self._occupied.take(self._slots(values)))
        key_indices = np.searchsorted(self.keys, values[candidate_indices]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == values[candidate_indices]
        return candidate_indices[is_match], key_indices[is_match]

    def _slots(self, values: np.ndarray) -> np.ndarray:
        slots = values * GOLDEN_RATIO_64
        slots >>= self._shift
        return slots.view(np.int64)
