"""MinHash compact windows, and seed-and-extend alignment of two texts from their hash collisions.

For a given hash function, the Cartesian tree of a text's shingles has the minimum hash at its root
and the ranges to its left and right as subtrees. All passages within a node's range that contain
its shingle, the *pivot*, have the same MinHash, so one record represents them all. A text of n
shingles has about 2n / w nodes of width w or more (Peng, Wang and Deng, SIGMOD 2023).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from tagloom.llm.hashing import mix64
from tagloom.llm.ragged import RaggedArray

_EPSILON = 1e-6
_LOW_32_BITS_MASK = 2**32 - 1
# Break hash ties by hashed position, which keeps the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


class Match(NamedTuple):
    """Matching shingle ranges in a text and its source, with the aligned fraction of their union."""

    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float


def build_compact_windows(
    shingles: RaggedArray, width: int, n_hashes: int
) -> dict[str, np.ndarray]:
    """Return each window's text ``row``, hash ``function``, ``signature`` and ``pivot``, and the
    ``first`` and ``last`` start positions of the ``width``-shingle passages it represents.
    """
    tie_breakers = shingles.positions.view(np.uint64) * np.uint64(
        _HASH_MULTIPLIER
    ) & np.uint64(_LOW_32_BITS_MASK)
    windows = []
    multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    for hash_index, multiplier in enumerate(multipliers):
        keys = (
            shingles.values * multiplier & ~np.uint64(_LOW_32_BITS_MASK) | tie_breakers
        )
        row, left, pivot, right = _build_cartesian_tree_nodes(
            shingles.holding(keys), width
        )
        signature = mix64(
            shingles.values[shingles.offsets[row] + pivot] + multiplier
        ).view(np.int64)
        first = np.maximum(left, pivot - width + 1)
        last = np.minimum(pivot, right - width)
        windows.append(
            np.stack(
                [row, np.full_like(row, hash_index), signature, pivot, first, last]
            )
        )
    return dict(
        zip(
            ("row", "function", "signature", "pivot", "first", "last"),
            np.hstack(windows),
        )
    )


def find_verified_matches(
    text: np.ndarray,
    source: np.ndarray,
    seeds: np.ndarray,
    width: int,
    min_similarity: float,
) -> Iterator[Match]:
    """Yield similar passages of at least ``width`` shingles around the seed position pairs.

    Each seed is extended to a run of equal shingles, then across mismatches to runs on both sides.
    Runs that are consecutive in both texts are chained while the aligned fraction of the passages'
    union meets ``min_similarity``. Passages overlap only where needed to cover another run.
    """
    runs = _find_exact_runs(text, source, seeds)
    if not runs:
        return
    runs = _extend_runs_across_gaps(text, source, runs, width // 2)
    runs = _extend_runs_across_gaps(
        text[::-1], source[::-1], _reverse_runs(text, source, runs), width // 2
    )
    runs = _reverse_runs(text, source, runs)
    chain_breaks = [
        index
        for index, (prev_run, run) in enumerate(pairwise(runs), 1)
        if not (
            0 <= run[0] - prev_run[1] <= width // 2
            and 0 <= run[2] - prev_run[3] <= width // 2
        )
    ]
    for chain_start, chain_end in pairwise([0, *chain_breaks, len(runs)]):
        yield from _find_matches_in_chain(
            runs[chain_start:chain_end], width, min_similarity
        )


def _find_matches_in_chain(
    chain: list[tuple], width: int, min_similarity: float
) -> Iterator[Match]:
    """Yield the similar passages that cover a chain of runs.

    A passage meets the threshold if the prefix score at its end is at least the prefix score at
    its start, so the furthest end for each start can be found by binary search.
    """

    def prefix_score(n_aligned: int, pos: int, source_pos: int) -> float:
        return n_aligned - min_similarity * (pos + source_pos - n_aligned)

    starts, ends, source_starts, source_ends = zip(*chain)
    cum_aligned = list(
        accumulate((end - start for start, end in zip(starts, ends)), initial=0)
    )
    suffix_maxima = list(
        accumulate(
            map(prefix_score, cum_aligned[::-1], ends[::-1], source_ends[::-1]), max
        )
    )
    n_covered, furthest, match = 0, 0, None
    for first, (start, source_start) in enumerate(zip(starts, source_starts)):
        min_score = prefix_score(cum_aligned[first], start, source_start) - _EPSILON
        upper_bound = len(chain) - bisect_left(suffix_maxima, min_score)
        for last in reversed(range(max(first, n_covered, furthest), upper_bound)):
            lengths = ends[last] - start, source_ends[last] - source_start
            if min(lengths) < width:
                break
            n_common = cum_aligned[last + 1] - cum_aligned[first]
            if (similarity := n_common / (sum(lengths) - n_common)) >= min_similarity:
                furthest = last
                match = Match(
                    start, ends[last], source_start, source_ends[last], similarity
                )
                break
        if match and first >= n_covered:
            yield match
            n_covered, match = furthest + 1, None


def _build_cartesian_tree_nodes(keys: RaggedArray, width: int) -> np.ndarray:
    """Return ``row, left, pivot, right`` for nodes at least ``width`` wide, in level order."""
    padded = np.append(keys.values, np.uint64(0))
    row = np.flatnonzero(keys.lengths >= width)
    bounds = np.stack([np.zeros_like(row), keys.lengths[row]], axis=1)
    levels = [np.zeros((4, 0), np.int64)]
    while len(row):
        flat_bounds = (bounds + keys.offsets[row, None]).ravel()
        min_keys = np.minimum.reduceat(padded[: flat_bounds[-1] + 1], flat_bounds)[::2]
        pivot = (
            min_keys * np.uint64(_HASH_MULTIPLIER_INVERSE)
            & np.uint64(_LOW_32_BITS_MASK)
        ).view(np.int64)
        left, right = bounds.T
        levels.append(np.array([row, left, pivot, right]))
        children = np.array([left, pivot, pivot + 1, right]).T.reshape(-1, 2)
        wide_indices = np.flatnonzero(children[:, 1] - children[:, 0] >= width)
        row = row[wide_indices // 2]
        bounds = children[wide_indices]
    return np.hstack(levels)


def _find_exact_runs(
    text: np.ndarray, source: np.ndarray, seeds: np.ndarray
) -> list[tuple]:
    """Extend seeds, sorted ascending, to maximal exact matches, none contained in another."""
    runs: list[tuple] = []
    for pos, source_pos in seeds.tolist():
        if runs and pos < runs[-1][1]:
            continue
        n_forward = _common_prefix_length(text[pos:], source[source_pos:])
        if n_forward:
            n_backward = _common_prefix_length(
                text[:pos][::-1], source[:source_pos][::-1]
            )
            while runs and runs[-1][0] >= pos - n_backward:
                runs.pop()
            runs.append(
                (
                    pos - n_backward,
                    pos + n_forward,
                    source_pos - n_backward,
                    source_pos + n_forward,
                )
            )
    return runs


def _extend_runs_across_gaps(
    text: np.ndarray, source: np.ndarray, runs: list[tuple], max_gap: int
) -> list[tuple]:
    """Return the runs plus those that follow them in both texts across gaps of up to ``max_gap``."""
    extended = runs[:1]
    for next_run in [
        *runs[1:],
        (len(text), len(text) + 1, len(source), len(source) + 1),
    ]:
        while extended[-1][1] < next_run[0]:
            _, end, _, source_end = extended[-1]
            tail = text[end:]
            source_tail = source[source_end:]
            gap = next_run[0] - end
            source_gap = next_run[2] - source_end
            if gap <= max_gap and 0 <= source_gap <= max_gap:
                tail = tail[:gap]
                source_tail = source_tail[:source_gap]
            offsets, source_offsets = (
                tail[: max_gap + 1, None] == source_tail[: max_gap + 1]
            ).nonzero()
            if not len(offsets):
                break
            nearest = (offsets + source_offsets).argmin()
            offset = int(offsets[nearest])
            source_offset = int(source_offsets[nearest])
            length = _common_prefix_length(tail[offset:], source_tail[source_offset:])
            pos = end + offset
            source_pos = source_end + source_offset
            if offset > gap or (offset == gap and pos + length < next_run[1]):
                break
            extended.append((pos, pos + length, source_pos, source_pos + length))
        if next_run[1] > extended[-1][1]:
            extended.append(next_run)
    return extended[:-1]


def _reverse_runs(
    text: np.ndarray, source: np.ndarray, runs: list[tuple]
) -> list[tuple]:
    """Map the runs to their positions in the reversed texts."""
    return [
        (
            len(text) - end,
            len(text) - start,
            len(source) - source_end,
            len(source) - source_start,
        )
        for start, end, source_start, source_end in reversed(runs)
    ]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    limit, n_matched = min(len(a), len(b)), 0
    while n_matched < limit:
        end = min(limit, 4 * n_matched + 256)
        mismatches = a[n_matched:end] != b[n_matched:end]
        if mismatches[offset := int(mismatches.argmax())]:
            return n_matched + offset
        n_matched = end
    return limit
