"""Helpers for grouping and slicing NumPy and Arrow arrays within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text processed per block, to bound task memory.
BLOCK_BYTES = 3_000_000


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks whose ``sizes`` sum to about ``target_size``."""
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // target_size)
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``BLOCK_BYTES`` of ``column``, keeping rows intact."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from split_batch(batch, sizes, BLOCK_BYTES)


def record_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build an Arrow record batch from the given columns, preserving their order."""
    return pa.record_batch(columns)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by slicing ``values`` at consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Expand group sizes into one group id per element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def factorize_sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in ascending key order, and each element's group id."""
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = sizes_to_group_ids(np.diff(run_starts, append=len(keys)))
    return order[run_starts], group_ids


def totals(
    group_ids: np.ndarray, values: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    """Sum ``values`` by group id, returning at least ``min_groups`` sums in the input dtype."""
    return np.bincount(group_ids, values, min_groups).astype(values.dtype)
