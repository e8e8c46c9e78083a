"""Vectorized tokenization and 64-bit word and n-gram hashing, without per-word Python objects."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.llm.ragged import RaggedArray, concat_ranges

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word hashes for each text, with each word's byte offsets in the flat ``utf8`` buffer."""

    hashes: RaggedArray
    utf8: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    def char_spans(self) -> tuple[RaggedArray, RaggedArray]:
        """Return each word's start and end within its text as zero-based code point offsets."""
        continuation_offsets = np.flatnonzero(self.utf8.values & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - continuation_offsets.searchsorted(byte_offsets)

        text_starts = np.repeat(
            to_char_offsets(self.utf8.offsets[:-1] + 1), self.hashes.lengths
        )
        starts, ends = (
            np.int32(to_char_offsets(offsets) - text_starts)
            for offsets in (self.starts, self.ends)
        )
        return self.hashes.holding(starts), self.hashes.holding(ends)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def to_padded_utf8(texts: pa.Array) -> RaggedArray:
    """Return each text's UTF-8 bytes, space-padded on both sides so no word spans two texts."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, texts.fill_null(""), space, separator)
    _, offsets, data = padded.cast(pa.large_string()).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return RaggedArray(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


def tokenize_whitespace(texts: pa.Array, detach_marks: bool = False) -> TokenizedTexts:
    """Split texts on ASCII whitespace, preserving case and punctuation.

    With ``detach_marks``, any of ``!"#$%&'()*+,-.`` after an ASCII letter starts a new word.
    """
    utf8 = to_padded_utf8(texts)
    data, split_points = utf8.values, None
    if detach_marks:
        is_letter = (data | 0x20) - ord("a") < 26
        is_punctuation = data - ord("!") <= ord(".") - ord("!")
        split_points = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
    return _words(utf8, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), split_points)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric words, treating punctuation as a delimiter."""
    utf8 = to_padded_utf8(pc.utf8_lower(texts))
    data = utf8.values
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    # Treat U+0080-00BF, U+2000-203F and U+3000-303F as non-ASCII punctuation.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data | 1) == 0xE3)
    three_byte = three_byte[data[three_byte + 1] == 0x80]
    in_word[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return _words(utf8, in_word)


def hash_ngrams(tokens: RaggedArray, n: int, keep_short: bool = False) -> RaggedArray:
    """Hash each token n-gram. With ``keep_short``, a shorter non-empty row yields one n-gram."""
    lengths = tokens.lengths
    starts = tokens.offsets[:-1] + (n - 1) * np.arange(len(tokens))
    padded = np.zeros(len(tokens.values) + (n - 1) * (len(tokens) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = tokens.values
    rolling_hashes = np.full(len(padded) - n + 1, n, np.uint64)
    for shift in range(n):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(lengths - n + 1, np.minimum(lengths, int(keep_short)))
    return RaggedArray.of_lengths(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), counts
    )


def slots(hashes: RaggedArray, n_bits: int) -> RaggedArray:
    """Map hashes to bucket indices in a hash table with ``2 ** n_bits`` entries."""
    return hashes.holding((hashes.values >> (64 - n_bits)).astype(np.int32))


def _words(
    utf8: RaggedArray, in_word: np.ndarray, split_points: np.ndarray | None = None
) -> TokenizedTexts:
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    if split_points is not None:
        boundaries = np.sort(
            np.concatenate([boundaries, np.repeat(split_points, 2)]), kind="stable"
        )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    hashes = _hash_spans(utf8.values, starts, ends - starts)
    return TokenizedTexts(
        RaggedArray(hashes, np.searchsorted(starts, utf8.offsets)), utf8, starts, ends
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Most words fit in the first chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        uint64_view[starts[span_idx] + offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_spans] += RaggedArray.of_lengths(
        mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA), n_extra_chunks
    ).sums()
    return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)
