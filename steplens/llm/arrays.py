"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, end)`` into parallel arrays of range ids and indices."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return range_ids, np.arange(len(range_ids)) + (ends - np.cumsum(lengths))[range_ids]


def chunk_slices(lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Split at sequence boundaries. A chunk exceeds ``chunk_size`` by at most the length of its first sequence."""
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(np.cumsum(lengths) // chunk_size)) + 1).tolist(),
        len(lengths),
    ]
    return map(slice, boundaries, boundaries[1:])


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by at least one range ``[start, end)``."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit rolling hash of the window starting at each position, in time independent of ``window_size``.

    Windows that extend past the end are zero-padded.
    """
    padded = np.concatenate(
        [np.zeros(1, np.uint64), hashes, np.zeros(window_size - 1, np.uint64)]
    )
    prefix_sums = np.cumsum(
        padded * np.cumprod(np.full(len(padded), _HASH_BASE, np.uint64))
    )
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    return mix64(
        (prefix_sums[window_size:] - prefix_sums[:-window_size]) * inverse_powers
    )


def find_duplicates(
    keys: np.ndarray, *extra_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of ``(all duplicate hashes, all but one per group)``. ``extra_keys`` holds additional hash bits."""
    order = np.argsort(keys)
    equals_next = np.logical_and.reduce(
        [np.diff(part[order]) == 0 for part in (keys, *extra_keys)]
    )
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[1:][equals_next]] = True
    has_duplicate = is_redundant.copy()
    has_duplicate[order[:-1][equals_next]] = True
    return has_duplicate, is_redundant
