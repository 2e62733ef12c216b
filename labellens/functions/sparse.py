"""Sparse feature batches with the two matrix-vector products used by linear models."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate number of tokens or values vectorised per chunk, to bound task memory.
SLICE_ELEMENTS = 250_000


class SparseRows:
    """CSR matrix where row ``i`` spans the next ``lengths[i]`` of ``indices`` and ``values``."""

    def __init__(
        self, lengths: np.ndarray, indices: np.ndarray, values: np.ndarray, width: int
    ):
        self.lengths = lengths.astype(np.intp, copy=False)
        self.indices = indices.astype(np.intp, copy=False)
        self.values = values.astype(np.float64, copy=False)
        self.width = width
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        self._filled = np.flatnonzero(self.lengths)

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value for all of its entries."""
        return np.repeat(row_values, self.lengths)

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row. Empty rows sum to 0."""
        sums = np.zeros(len(self.lengths))
        sums[self._filled] = np.add.reduceat(entries, self.offsets[self._filled])
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with ``weights``."""
        entries = weights.take(self.indices)
        entries *= self.values
        return self.row_sums(entries)

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Compute the weighted sum of ``values ** power`` for each feature."""
        entries = self.per_entry(row_weights)
        for _ in range(power):
            entries *= self.values
        return np.bincount(self.indices, entries, self.width)

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        lengths = self.lengths[row_indices]
        shifts = self.offsets[row_indices] - (np.cumsum(lengths) - lengths)
        entry_indices = np.repeat(shifts, lengths) + np.arange(lengths.sum())
        return SparseRows(
            lengths, self.indices[entry_indices], self.values[entry_indices], self.width
        )

    def entries(self, row: int) -> tuple[list[int], list[float]]:
        """Return the feature indices and values of one row."""
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.indices[row_slice].tolist(), self.values[row_slice].tolist()


def split_list_column(list_column: pa.Array) -> list[slice]:
    """Split a list column into one or more row slices of about ``SLICE_ELEMENTS`` elements."""
    sizes = list_column.value_lengths().fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // SLICE_ELEMENTS
    split_points = np.flatnonzero(np.diff(chunk_ids)) + 1
    return [
        slice(*bounds)
        for bounds in pairwise([0, *split_points.tolist(), len(list_column)])
    ]


def in_short_spans(
    function: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap a row-wise function to process a list column in chunks from ``split_list_column``."""

    def apply_in_chunks(list_column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(list_column[chunk]) for chunk in split_list_column(list_column)]
        )

    return apply_in_chunks


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(list_column: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    return list_column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
