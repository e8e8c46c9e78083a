"""Latent semantic analysis using a randomised SVD of the corpus's passage-level TF-IDF matrix.

The matrix A has one row per passage and is never materialised. Each task multiplies its rows by a
random matrix Omega and accumulates the fixed-size sketch A^T (A Omega). The right singular vectors
are computed from that sketch alone (Halko, Martinsson and Tropp, "Finding structure with
randomness", 2011). Terms are mapped to A's columns by signed feature hashing, which preserves inner
products and bounds the model size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagloom.llm.batches import share, tree_sum, iter_text_chunks
from tagloom.llm.hashing import tokenize_alphanumeric, slots
from tagloom.llm.ragged import RaggedArray, concat_ranges
from tagloom.llm.rows import sanitize_text

TERM_BITS = 20
PASSAGE_WORDS = 128
BLOCK_WORDS = 8

# IDF smoothing: terms in less than this fraction of passages get roughly equal weights, so no
# single rare term dominates its passage.
_RARE_TERM_FRACTION = 0.02
_OVERSAMPLING = 8
_ROW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LatentSpace:
    """LSA model with a signed IDF weight per hashed term and a latent vector per column."""

    term_weights: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray

    def block_vectors(self, words: RaggedArray) -> RaggedArray:
        """Embed each text in blocks of ``BLOCK_WORDS`` words.

        The vector of a longer passage is the sum of its block vectors.
        """
        columns, weights, n_blocks = _split_into_padded_rows(
            words, self.term_weights, len(self.basis), BLOCK_WORDS
        )
        vectors = np.empty((len(columns), 1, self.basis.shape[1]), np.float32)
        for start in range(0, len(columns), _ROW_BATCH_SIZE // 4):
            rows = slice(start, start + _ROW_BATCH_SIZE // 4)
            vectors[rows] = weights[rows, None] @ self.basis.take(columns[rows], axis=0)
        return RaggedArray.of_lengths(vectors[:, 0], n_blocks)


def fit(
    docs: DataFrame,
    rank: int = 128,
    n_columns: int = 2048,
    power_iterations: int = 0,
    seed: int = 0,
) -> LatentSpace:
    """Fit on all passages in the ``text`` column, using two scans plus one per power iteration.

    Without power iterations the basis favours the dominant topics but still spans rare terms,
    which suits passage retrieval. If the corpus is too small for the requested rank, the basis is
    padded with random directions.
    """
    texts = docs.select(sanitize_text())
    counts = tree_sum(texts, _count_passages, (2**TERM_BITS + 1,))
    n_passages = counts[-1]
    smoothing = _RARE_TERM_FRACTION * counts[-1] + 10
    idf = np.log((n_passages + 2 * smoothing) / (counts[:-1] + smoothing))
    term_weights = (idf * np.repeat([1, -1], 2 ** (TERM_BITS - 1))).astype(np.float32)

    projection = np.random.default_rng(seed).standard_normal(
        (n_columns, rank + _OVERSAMPLING)
    )
    sketch = _gram_product(texts, term_weights, projection)
    for _ in range(power_iterations):
        projection = np.linalg.qr(sketch).Q
        sketch = _gram_product(texts, term_weights, projection)

    # With Y = A Omega and Q = Y (Y^T Y)^(-1/2), the small matrix to decompose is A^T Q.
    eigenvalues, eigenvectors = np.linalg.eigh(projection.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    projected = (
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    singular_vectors, singular_values, _ = np.linalg.svd(projected, full_matrices=False)
    return LatentSpace(
        term_weights,
        _build_fold_in_matrix(
            singular_vectors[:, :rank], singular_values[:rank], projection[:, :rank]
        ),
        singular_values[:rank],
    )


def _build_fold_in_matrix(
    vectors: np.ndarray, singular_values: np.ndarray, fallback_basis: np.ndarray
) -> np.ndarray:
    """Return the fold-in matrix V Sigma^-1 with L2-normalised rows.

    Without Sigma^-1, a few dominant directions, such as language, would make all their passages
    look similar. Normalising the rows makes a term's importance depend only on its IDF.
    """
    basis = fallback_basis / np.linalg.norm(fallback_basis, axis=0)
    basis[:, : len(singular_values)] = (
        vectors * singular_values.min(initial=1e30) / singular_values
    )
    basis /= np.maximum(np.linalg.norm(basis, axis=1, keepdims=True), 1e-30)
    return np.ascontiguousarray(basis, np.float32)


def _count_passages(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> None:
    """Accumulate each term's passage frequency in ``counts``, and all passages in ``counts[-1]``."""
    for chunk in iter_text_chunks(batches):
        terms = slots(tokenize_alphanumeric(chunk["text"]).hashes, TERM_BITS)
        positions, n_passages = _compute_padded_positions(terms.lengths, PASSAGE_WORDS)
        pairs = np.sort(positions // PASSAGE_WORDS << TERM_BITS | terms.values)
        np.add.at(
            counts, pairs[np.diff(pairs, prepend=-1) != 0] & (2**TERM_BITS - 1), 1.0
        )
        counts[-1] += n_passages.sum()


def _gram_product(
    texts: DataFrame, term_weights: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Compute A^T (A Omega), where A's rows are the passages' L2-normalised TF-IDF vectors."""
    broadcast_arrays = share(
        texts.sparkSession, (term_weights, projection.astype(np.float32))
    )

    def accumulate(batches: Iterator[pa.RecordBatch], total: np.ndarray) -> None:
        signed_idf, omega = broadcast_arrays.value
        for chunk in iter_text_chunks(batches):
            words = tokenize_alphanumeric(chunk["text"]).hashes
            columns, weights, _ = _split_into_padded_rows(
                words, signed_idf, len(omega), PASSAGE_WORDS
            )
            for start in range(0, len(columns), _ROW_BATCH_SIZE):
                rows = slice(start, start + _ROW_BATCH_SIZE)
                block = np.zeros((len(columns[rows]), len(omega)), np.float32)
                flat_indices = (
                    columns[rows] + len(omega) * np.arange(len(block))[:, None]
                )
                np.add.at(block.ravel(), flat_indices.ravel(), weights[rows].ravel())
                squared_norms = np.maximum(np.vecdot(block, block), 1e-12)
                total += block.T @ (block @ omega / squared_norms[:, None])

    return tree_sum(texts, accumulate, projection.shape)


def _split_into_padded_rows(
    words: RaggedArray, term_weights: np.ndarray, n_columns: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into rows of ``width`` words; return column indices, weights and rows per text.

    Padding and consecutive repeats of a word get zero weight.
    """
    positions, n_rows = _compute_padded_positions(words.lengths, width)
    terms = np.full((n_rows.sum(), width), -1, np.int32)
    terms.ravel()[positions] = slots(words, TERM_BITS).values
    mask = terms >= 0
    mask[:, 1:] &= terms[:, 1:] != terms[:, :-1]
    return (
        terms.view(np.uint32) % np.uint32(n_columns),
        term_weights.take(terms) * mask,
        n_rows,
    )


def _compute_padded_positions(
    lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's flat index after padding texts to whole rows, and the rows per text."""
    n_rows = -(-lengths // width)
    return concat_ranges((np.cumsum(n_rows) - n_rows) * width, lengths), n_rows
