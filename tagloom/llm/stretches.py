"""Find candidate regions for near-duplicate passages and select the shingles used to probe them.

A near-duplicate passage starts and ends with a shingle shared with its source, and most of the
shingles in between are shared too. Overlapping passages of this kind are merged into a *candidate
region*. A short shared line surrounded by unique text is not a candidate, however common it is.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_EPSILON = 1e-6


def find_candidate_regions(
    positions: np.ndarray, window_size: int, min_similarity: float
) -> list[slice]:
    """Return candidate regions as slices of ``positions``, the sorted shared-shingle positions."""
    indices = np.arange(len(positions))
    surplus = indices - min_similarity * positions
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
    ends = np.searchsorted(
        -suffix_max, 1 - min_similarity - surplus + _EPSILON, "right"
    )
    starts = indices[positions[ends - 1] - positions + 1 >= window_size]
    if not len(starts):
        return []
    ends = np.maximum.accumulate(ends[starts])
    gaps = np.flatnonzero(starts[1:] >= ends[:-1])
    return list(map(slice, starts[[0, *gaps + 1]], ends[[*gaps, -1]]))


def select_probes(
    positions: np.ndarray,
    frequencies: np.ndarray,
    is_target: np.ndarray,
    window_size: int,
    min_similarity: float,
) -> np.ndarray:
    """Return a mask of probe shingles that covers every similar passage matching a target shingle.

    Such a passage has ``window_size`` consecutive shingles with at most ``max_mismatches``
    mismatches, so it must match one of the ``max_mismatches + 1`` rarest in that window (prefix
    filtering). A region uses its target shingles instead if their total frequency is lower.
    """
    max_mismatches = min(
        int(2 * window_size * (1 - min_similarity) + _EPSILON), window_size - 1
    )
    is_probe = np.zeros(len(positions), bool)
    for region in find_candidate_regions(positions, window_size, min_similarity):
        if is_target[region].any():
            offsets = positions[region] - positions[region][0]
            region_freqs = frequencies[region]
            freq_order = np.argsort(region_freqs, kind="stable")
            ranks = np.full(offsets[-1] + 1, -1, np.int32)
            ranks[offsets[freq_order]] = np.arange(len(offsets))
            lowest_ranks = np.partition(
                sliding_window_view(ranks, window_size), max_mismatches
            )[:, : max_mismatches + 1]
            is_rare = np.zeros(len(offsets), bool)
            is_rare[freq_order[lowest_ranks[lowest_ranks >= 0]]] = True
            is_probe[region] = min(is_rare, is_target[region], key=region_freqs.dot)
    return is_probe
