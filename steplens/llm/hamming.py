"""Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments. Two fingerprints with a small Hamming distance have a proportionally smaller
distance in at least one segment, so searching a small Hamming ball around each segment finds every neighbour.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

BITS = 64


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits starting at bit offset ``shift``, searched within Hamming distance ``radius``."""

    shift: int
    width: int
    radius: int


def plan_segments(num_segments: int, radius: int) -> list[Segment]:
    """Return the segments to search so that no fingerprint within ``radius`` is missed.

    A pair missed by a segment differs in at least that segment's radius plus one bits, and these minimums sum to more
    than ``radius`` (pigeonhole principle). With a small ``radius``, some segments need no search and are omitted.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"A radius must be from 0 to {BITS - 1} bits, not {radius}")
    offsets = [-(-BITS * index // num_segments) for index in range(num_segments + 1)]
    return [
        Segment(
            offsets[index],
            offsets[index + 1] - offsets[index],
            (radius - index) // num_segments,
        )
        for index in range(min(num_segments, radius + 1))
    ]


def hamming_ball(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set, in ascending order of popcount."""
    return [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(width), size)
    ]
