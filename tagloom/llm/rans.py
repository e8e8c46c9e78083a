"""A static, interleaved range asymmetric numeral system (rANS) coder (Duda 2013; Giesen 2014).

The i-th id of a block is assigned to lane i mod n. Each lane has a 64-bit state and all lanes share
one stream of 32-bit words, so each step is vectorized across lanes. The states are checkpointed
every ``SEGMENT_STEPS`` steps, and decoding can start from any checkpoint.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

PRECISION_BITS = 20
MAX_LANES = 1024
SEGMENT_STEPS = 256

_STATE_LOWER_BOUND = 2**32


class CorruptBlockError(ValueError):
    """Raised when an encoded block is truncated or fails checksum validation."""


class Checkpoint(NamedTuple):
    """The decoder state at the start of a segment, and the CRC-32 of the segment's ids."""

    n_ids: int
    first_word: int
    crc32: int
    states: bytes


def ids_crc32(ids: np.ndarray) -> int:
    """Compute the CRC-32 of ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2 ** PRECISION_BITS``, giving every observed id at least 1."""
    is_observed = counts > 0
    free_slots = 2**PRECISION_BITS - is_observed.sum()
    if free_slots < 0:
        raise ValueError(f"more than {2**PRECISION_BITS} distinct ids")
    frequencies = (counts * (free_slots / max(counts.sum(), 1))).astype(
        np.int64
    ) + is_observed
    frequencies[counts.argmax()] += 2**PRECISION_BITS - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks using a shared frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_at = np.repeat(ids, frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Return a block's payload and checkpoints, encoded in reverse so it decodes in order."""
        n_lanes = min(len(ids) // SEGMENT_STEPS + 1, MAX_LANES)
        all_states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        words, n_words, snapshots = [np.zeros(0, np.uint64)], 0, []
        for segment_start in reversed(range(0, len(ids), n_lanes * SEGMENT_STEPS)):
            segment = ids[segment_start : segment_start + n_lanes * SEGMENT_STEPS]
            frequencies = self._frequencies.take(segment)
            starts = self._starts.take(segment)
            if not frequencies.all():
                raise ValueError("an id is missing from the frequency table")
            for offset in reversed(range(0, len(segment), n_lanes)):
                frequency = frequencies[offset : offset + n_lanes]
                states = all_states[: len(frequency)]
                renorm_lanes = (states >> (64 - PRECISION_BITS) >= frequency).nonzero()[
                    0
                ]
                words.append(states.take(renorm_lanes))
                n_words += len(renorm_lanes)
                states[renorm_lanes] = words[-1] >> 32
                quotient, remainder = np.divmod(states, frequency)
                states[:] = (
                    (quotient << PRECISION_BITS)
                    + remainder
                    + starts[offset : offset + n_lanes]
                )
            snapshots.append(
                (len(segment), n_words, ids_crc32(segment), all_states.astype("<u8"))
            )
        checkpoints = [
            Checkpoint(n_ids, n_words - n_remaining_words, crc32, states.tobytes())
            for n_ids, n_remaining_words, crc32, states in reversed(snapshots)
        ]
        return np.concatenate(words[::-1]).astype("<u4").tobytes(), checkpoints

    def decode(self, payload: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode the ids of one segment and verify their checksum."""
        words = np.frombuffer(payload, "<u4", len(payload) // 4)
        next_word = checkpoint.first_word
        states = np.frombuffer(checkpoint.states, "<u8")
        ids = np.empty(checkpoint.n_ids, np.uint32)
        for offset in range(0, len(ids), len(states)):
            states = states[: len(ids) - offset]
            slot = states & (2**PRECISION_BITS - 1)
            decoded_ids = self._id_at.take(slot.view(np.int64)).astype(np.int64)
            ids[offset : offset + len(decoded_ids)] = decoded_ids
            states = (states >> PRECISION_BITS) * self._frequencies.take(decoded_ids)
            states += slot - self._starts.take(decoded_ids)
            renorm_lanes = (states < _STATE_LOWER_BOUND).nonzero()[0]
            if next_word + len(renorm_lanes) > len(words):
                raise CorruptBlockError("a block ends too early")
            states[renorm_lanes] = (
                states.take(renorm_lanes) << 32
                | words[next_word : next_word + len(renorm_lanes)]
            )
            next_word += len(renorm_lanes)
        if ids_crc32(ids) != checkpoint.crc32:
            raise CorruptBlockError("a segment does not match its checksum")
        return ids
