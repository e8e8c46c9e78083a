"""Ragged arrays: variable-length sequences in one flat array, for vectorized NumPy operations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split flat values into sequences of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_spans(
        cls, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Copy the given spans of ``source`` into a new ragged array."""
        offsets = cls.of_lengths(source, lengths).offsets
        indices = np.repeat(starts - offsets[:-1], lengths)
        indices += np.arange(offsets[-1])
        return cls(source.take(indices, axis=0), offsets)

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from an Arrow list column. Null lists become empty sequences."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(), lengths)

    def to_arrow(self) -> pa.ListArray:
        """Convert the sequences to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its sequence."""
        return concat_ranges(0, self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the sequences at the given indices."""
        starts = self.offsets[indices]
        return RaggedArray.of_spans(
            self.values, starts, self.offsets[indices + 1] - starts
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values of every sequence with a flat boolean mask."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence, or 0 for an empty one."""
        sums = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        non_empty = np.flatnonzero(self.lengths)
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[non_empty])
        return sums

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each sequence's distinct values in ascending order, and their counts."""
        values = self.values.copy()
        bounds = self.offsets.tolist()
        for start, end in zip(bounds, bounds[1:]):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            values[run_starts[:-1]], np.searchsorted(run_starts, self.offsets)
        ), np.diff(run_starts)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def concat_rowwise(parts: list[RaggedArray]) -> RaggedArray:
    """Concatenate the ``i``-th sequences of all parts, for every ``i``."""
    offsets = sum(part.offsets for part in parts)
    sequences = [part[index] for index in range(len(offsets) - 1) for part in parts]
    return RaggedArray(np.concatenate([parts[0].values[:0], *sequences]), offsets)
