"""Encode full texts to token ids with the ``tokenizers`` library, caching the ids of each word."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tagloom.llm.hashing import TokenizedTexts, slots, tokenize_whitespace
from tagloom.llm.ragged import RaggedArray

_CACHE_BITS = 22
_CACHED_IDS = 2**24
_WORDS_PER_CALL = 512
_PROBE_TEXT = (
    " A b  it's\tc\n\nd .\r\n1 2 \x0b\x0c- e \u0301f g.h, i-j k!! (l) m#$%&*+ n\"o"
)


class TextEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    If the tokenizer discards whitespace and splits letters from punctuation, a text's ids are the
    concatenation of its words' ids. In that case they are stored in a fixed-size cache, keyed by
    word hash, that persists for the lifetime of the worker.
    """

    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        self._n_cached = 0

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, initialized lazily in the process that uses it."""
        # Each task has one core, so a thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if self._goes_word_by_word:
            return self._encode_by_word(tokenize_whitespace(texts, detach_marks=True))
        encoded = [self._ids(text) for text in texts.to_pylist()]
        return RaggedArray.of_lengths(
            np.fromiter(chain(*encoded), np.uint32), list(map(len, encoded))
        )

    @cached_property
    def _goes_word_by_word(self) -> bool:
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        words = _words_to_arrow(
            tokenize_whitespace(pa.array([probe]), detach_marks=True), slice(None)
        )
        return self._ids(probe) == list(chain(*map(self._ids, words.to_pylist())))

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens that have the end-of-word suffix."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        word_end_ids = [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)

    @cached_property
    def _cache(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash table of (word hash, span) entries, and the token id pool the spans point into."""
        id_dtype = np.min_scalar_type(len(self._ends_word))
        return np.zeros((2**_CACHE_BITS, 2), np.int64), np.empty(_CACHED_IDS, id_dtype)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_by_word(self, words: TokenizedTexts) -> RaggedArray:
        entries, pool = self._cache
        hashes = words.hashes.values.view(np.int64)
        buckets = slots(words.hashes, _CACHE_BITS).values
        cached_hashes, spans = entries.take(buckets, axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_ids = self._encode_words(_words_to_arrow(words, unique_misses))
        spans[misses] = (
            (self._n_cached + new_ids.offsets[:-1]) << 32 | new_ids.lengths
        )[inverse]

        n_cached = self._n_cached + len(new_ids.values)
        if n_cached <= len(pool):
            pool[self._n_cached : n_cached], self._n_cached = new_ids.values, n_cached
            entries[buckets[unique_misses]] = np.stack(
                [hashes[unique_misses], spans[unique_misses]], axis=1
            )
        else:
            pool = np.concatenate([pool[: self._n_cached], new_ids.values])
            entries[:], self._n_cached = 0, 0
        ids = RaggedArray.of_spans(pool, spans >> 32, spans & (2**32 - 1))
        return RaggedArray(ids.values, ids.offsets[words.hashes.offsets])

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha)
        other_words = words.filter(~is_alpha)
        parts = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        for subset, encode in (
            (alpha_words, self._encode_together),
            (other_words, self._encode_apart),
        ):
            batch_starts = range(0, len(subset), _WORDS_PER_CALL)
            parts += (
                encode(subset[start : start + _WORDS_PER_CALL])
                for start in batch_starts
            )
        encoded = RaggedArray.of_lengths(*map(np.concatenate, zip(*parts)))
        return encoded.take(np.argsort(~is_alpha, kind="stable").argsort())

    def _encode_together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one string and return the token ids and the token count per word.

        Twice as fast as ``_encode_apart``, which is the fallback when end-of-word suffixes do not
        identify every word boundary.
        """
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
            0
        ].as_py()
        ids = np.array(self._ids(text), np.uint32)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._encode_apart(words)
        return ids, np.diff(word_ends, prepend=0)

    def _encode_apart(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoding = self.tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return np.array(encoding.ids, np.uint32), lengths


def _words_to_arrow(words: TokenizedTexts, indices: np.ndarray | slice) -> pa.Array:
    starts = words.starts[indices]
    utf8 = RaggedArray.of_spans(words.utf8.values, starts, words.ends[indices] - starts)
    buffers = pa.py_buffer(utf8.offsets.astype(np.int32)), pa.py_buffer(utf8.values)
    return pa.StringArray.from_buffers(len(utf8), *buffers)
