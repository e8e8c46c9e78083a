"""Vectorized pruning of candidate sources whose alignment with a text would remove nothing new.

The *dot plot* of two texts has a box wherever their shingles match. An alignment starts at a seed
and extends from box to box across gaps of at most half a passage, so it stays within one *patch*:
a group of boxes with no larger gap in either text. A patch's coverage of the two texts gives an
upper bound on the similarity of every passage in it, so pruning causes no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tagloom.llm.ragged import RaggedArray, concat_ranges

_EPSILON = 1e-3
_SPARE_BITS = 4
_BOXES_AT_ONCE = 100_000
_BOXES_PER_ALIGNMENT = 2_000


@dataclass(frozen=True)
class Segments:
    """Run-length encoded shingles with their positions. ``last_seeds`` is -1 for unseeded runs."""

    shingles: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    first_seeds: np.ndarray
    last_seeds: np.ndarray

    @classmethod
    def of(cls, shingles: RaggedArray, seeds: RaggedArray) -> Segments:
        """Build the segments of each text from its shingles and seed positions."""
        positions = shingles.positions.astype(np.int32)
        is_boundary = np.append(positions == 0, True)
        is_boundary[1:-1] |= shingles.values[1:] != shingles.values[:-1]
        starts = positions[is_boundary[:-1]]
        ends = positions[is_boundary[1:]] + 1
        seeds = seeds.where(seeds.values < shingles.lengths[seeds.owners])
        seed_indices = shingles.offsets[seeds.owners] + seeds.values
        seed_segments = (
            np.flatnonzero(is_boundary).searchsorted(seed_indices, "right") - 1
        )
        first_seeds = ends.copy()
        last_seeds = np.full_like(ends, -1)
        np.minimum.at(first_seeds, seed_segments, positions[seed_indices])
        np.maximum.at(last_seeds, seed_segments, positions[seed_indices])
        return cls(
            shingles.where(is_boundary[:-1]), starts, ends, first_seeds, last_seeds
        )


class _Boxes(NamedTuple):
    """Dot plot boxes, stored as columns.

    ``earliest`` is the first text position reachable from the seeds if the box is the only one in
    its patch.
    """

    candidate: np.ndarray
    patch: np.ndarray
    is_seeded: np.ndarray
    earliest: np.ndarray
    start: np.ndarray
    end: np.ndarray
    source_start: np.ndarray
    source_end: np.ndarray

    def take(self, indices: np.ndarray) -> _Boxes:
        return _Boxes(*(column[indices] for column in self))


def prune_candidates(
    text: Segments,
    sources: Segments,
    candidates: np.ndarray,
    removed_ranges: list[tuple[int, int]],
    width: int,
    min_similarity: float,
) -> np.ndarray:
    """Return the candidate sources that may have a match not contained in any removed range.

    ``text`` must hold the segments of a single text.
    """
    latest_start = np.arange(text.ends.max(initial=0) + 1) - width
    for start, end in removed_ranges:
        latest_start[start : end + 1] = np.minimum(
            latest_start[start : end + 1], start - 1
        )

    text_hashes = text.shingles.values
    source_hashes = sources.shingles.values
    order = np.argsort(text_hashes)
    n_bits = len(text_hashes).bit_length() + _SPARE_BITS
    bucket_sizes = np.bincount(
        (text_hashes >> 64 - n_bits).view(np.int64), minlength=2**n_bits
    )
    lengths = sources.shingles.lengths[candidates]
    source_idx = concat_ranges(sources.shingles.offsets[candidates], lengths)
    bucket = (source_hashes[source_idx] >> 64 - n_bits).view(np.int64)
    hits = np.flatnonzero((bucket_sizes > 0)[bucket])
    candidate = np.repeat(np.arange(len(candidates)), lengths)[hits]
    source_idx = source_idx[hits]
    bucket = bucket[hits]
    n_hits = bucket_sizes[bucket]
    bucket_start = np.cumsum(bucket_sizes)[bucket] - n_hits

    # Two periodic texts produce so many boxes that aligning them is cheaper than pruning.
    n_boxes = np.bincount(candidate, n_hits, len(candidates))
    is_kept = n_boxes > _BOXES_PER_ALIGNMENT + lengths
    n_boxes[is_kept], n_hits[is_kept[candidate]] = 0, 0
    batch_bounds = np.flatnonzero(np.diff(np.cumsum(n_boxes) // _BOXES_AT_ONCE)) + 1
    for batch in np.split(
        np.arange(len(candidate)), candidate.searchsorted(batch_bounds)
    ):
        text_idx = order[concat_ranges(bucket_start[batch], n_hits[batch])]
        hit_idx = np.repeat(batch, n_hits[batch])
        is_equal = text_hashes[text_idx] == source_hashes[source_idx[hit_idx]]
        text_idx = text_idx[is_equal]
        hit_idx = hit_idx[is_equal]
        boxes = _build_boxes(
            text, sources, candidate[hit_idx], text_idx, source_idx[hit_idx]
        )
        for along_text in (True, False, True):
            if len(boxes.patch):
                boxes = _split_and_prune_patches(
                    boxes, along_text, latest_start, width, min_similarity
                )
        is_kept[boxes.candidate] = True
    return candidates[is_kept]


def _build_boxes(
    text: Segments,
    sources: Segments,
    candidate: np.ndarray,
    text_idx: np.ndarray,
    source_idx: np.ndarray,
) -> _Boxes:
    """Merge segment matches consecutive in both texts into boxes, with one patch per candidate."""
    is_boundary = np.ones(len(candidate) + 1, bool)
    is_boundary[1:-1] = (
        (np.diff(candidate) != 0)
        | (np.diff(text_idx) != 1)
        | (np.diff(source_idx) != 1)
    )
    first = np.flatnonzero(is_boundary[:-1])
    last = np.flatnonzero(is_boundary[1:])
    has_seeds = (text.last_seeds[text_idx] >= 0) & (sources.last_seeds[source_idx] >= 0)
    start = text.starts[text_idx[first]]
    source_start = sources.starts[source_idx[first]]
    seed_offset = sources.last_seeds[source_idx[first]] - source_start
    return _Boxes(
        candidate=candidate[first],
        patch=candidate[first],
        is_seeded=np.logical_or.reduceat(has_seeds, first),
        earliest=np.where(
            first == last, text.first_seeds[text_idx[first]] - seed_offset, start
        ),
        start=start,
        end=text.ends[text_idx[last]],
        source_start=source_start,
        source_end=sources.ends[source_idx[last]],
    )


def _split_and_prune_patches(
    boxes: _Boxes,
    along_text: bool,
    latest_start: np.ndarray,
    width: int,
    min_similarity: float,
) -> _Boxes:
    """Split patches along the text or source axis and keep those that may contain a passage.

    Each aligned shingle scores ``1 - min_similarity`` and each gap shingle in either text costs
    ``min_similarity``; a passage is similar if its total score is non-negative. ``latest_start``
    maps a passage's end position in the text to the last start position at which it is long
    enough and not contained in a removed range.
    """
    axes = [(boxes.start, boxes.end), (boxes.source_start, boxes.source_end)]
    split_axis, cross_axis = axes if along_text else axes[::-1]
    stride = int(max(boxes.end.max(), boxes.source_end.max())) + width
    # Offset each patch into its own range so that cumulative minima and maxima reset per patch.
    order = np.argsort(boxes.patch * stride + split_axis[0], kind="stable")
    offset = boxes.patch[order] * stride
    start = offset + split_axis[0][order]
    end = np.maximum.accumulate(offset + split_axis[1][order])
    prev_end = np.append(-width, end[:-1])
    gap = np.maximum(start - prev_end, 0)
    covered = np.cumsum(end - prev_end - gap)
    is_first = gap > width // 2
    patch_starts = np.flatnonzero(is_first)
    patch = np.cumsum(is_first) - 1

    prefix_max_end = np.maximum.accumulate(patch * stride + cross_axis[1][order])
    suffix_min_start = np.minimum.accumulate(
        (patch * stride + cross_axis[0][order])[::-1]
    )[::-1]
    gap[1:] += np.maximum(suffix_min_start[1:] - prefix_max_end[:-1], 0)
    end_score = (1 - min_similarity) * covered - min_similarity * np.cumsum(
        gap * ~is_first
    )
    end_score -= patch * stride
    min_start_score = np.minimum.accumulate(
        end_score - (1 - min_similarity) * (end - start)
    )
    max_start = offset + latest_start[end - offset] if along_text else end - width
    start_idx = start.searchsorted(max_start, "right") - 1
    is_valid_end = (start_idx >= patch_starts[patch]) & (
        end_score >= min_start_score[start_idx] - _EPSILON
    )

    is_singleton = is_first & np.append(is_first[1:], True)
    is_valid_end &= ~is_singleton | (boxes.earliest <= latest_start[boxes.end])[order]
    is_seeded = np.logical_or.reduceat(boxes.is_seeded[order], patch_starts)
    keep = (is_seeded & np.logical_or.reduceat(is_valid_end, patch_starts))[patch]
    return boxes.take(order[keep])._replace(patch=patch[keep])
