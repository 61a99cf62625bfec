"""NumPy and Arrow helpers shared by the tasks of several operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

INT64_MAX = np.iinfo(np.int64).max


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs in which all columns are constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build a boolean mask of length ``size`` that is True inside any of the half-open ranges."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    boundaries = np.maximum.accumulate(np.column_stack([starts, ends]).ravel())
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def find_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


class Groups:
    """An in-memory group-by on an integer key, with groups indexed in ascending key order."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        sorted_keys = keys[self.order]
        self.bounds = find_run_offsets(sorted_keys)
        self.keys = sorted_keys[self.bounds[:-1]]

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce each group to a single value with ``ufunc``."""
        return ufunc.reduceat(values[self.order], self.bounds[:-1])

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to its elements, in the original element order."""
        element_values = np.empty(len(self.order), group_values.dtype)
        element_values[self.order] = np.repeat(group_values, np.diff(self.bounds))
        return element_values

    def firsts(self) -> np.ndarray:
        """Return the index of the first element in each group."""
        return np.minimum.reduceat(self.order, self.bounds[:-1])

    def members(self) -> list[np.ndarray]:
        """Return the indices of the elements in each group."""
        return [
            self.order[start:end]
            for start, end in zip(self.bounds[:-1], self.bounds[1:])
        ]
