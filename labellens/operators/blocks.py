"""Pack training rows into compact blocks for caching and repeated scans.

A block holds the feature vectors of a few thousand rows at about six bytes per entry. Rows are
deduplicated within each block and stored with their row and positive counts, so a heavily
duplicated text adds almost no cost to a pass and is merged without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labellens.functions.expressions import columns
from labellens.functions.sparse import SparseRows, split_list_column
from labellens.operators.features import Featuriser
from labellens.spec import LabelSpec

# This block size keeps a pass's temporary arrays within the CPU cache.
BLOCK_ROWS = 2_000

# Minimum count for a block to report a vector as frequent, and the maximum number tracked globally.
_MIN_COPIES, _MAX_REPEATED = 10, 8

_BLOCK_SCHEMA = """
    lengths binary, indices binary, values binary, keys binary, counts binary,
    entry_count bigint, totals array<bigint>,
    repeated array<struct<key: bigint, copies: bigint, indices: array<int>, values: array<double>>>
"""


class Block(NamedTuple):
    """Distinct feature vectors with their hash keys, row counts and per-label positive counts."""

    vectors: SparseRows
    keys: np.ndarray
    copies: np.ndarray
    positives: np.ndarray


class TrainingTotals(NamedTuple):
    """Entry, row and per-label positive counts for a training set."""

    entry_count: int
    row_count: int
    positives: list[int]


class FrequentRows(NamedTuple):
    """Hash keys and dense feature vectors of the most frequent rows."""

    keys: list[int]
    vectors: np.ndarray


def _count_by_group(
    rows: pa.RecordBatch, group_ids: np.ndarray, label_columns: list[str]
) -> np.ndarray:
    """Return the row count, then the per-label positive counts, for each group of duplicates."""
    positives = [
        np.bincount(group_ids, rows[name].to_numpy() == 1) for name in label_columns
    ]
    return np.array([np.bincount(group_ids), *positives], np.uint16)


def _pack(keys: np.ndarray, counts: np.ndarray, vectors: SparseRows) -> dict[str, Any]:
    frequent_rows = [
        (keys[row], counts[0, row], *vectors.entries(row))
        for row in np.flatnonzero(counts[0] >= _MIN_COPIES)
    ]
    return {
        "lengths": vectors.lengths.astype(np.int32).tobytes(),
        "indices": vectors.indices.astype(np.min_scalar_type(vectors.width)).tobytes(),
        "values": vectors.values.astype(np.float32).tobytes(),
        "keys": keys.tobytes(),
        "counts": counts.tobytes(),
        "entry_count": len(vectors.values),
        "totals": counts.sum(axis=1).tolist(),
        "repeated": frequent_rows,
    }


def pack_blocks(train: DataFrame, featuriser: Featuriser, spec: LabelSpec) -> DataFrame:
    """Pack training data into one row per block. Blocks of long texts hold fewer training rows."""
    label_columns = spec.per_label("true")
    schema = StructType.fromDDL(_BLOCK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                keys, first_indices, group_ids = np.unique(
                    rows["key"], return_index=True, return_inverse=True
                )
                counts = _count_by_group(rows, group_ids, label_columns)
                distinct = rows[featuriser.column].take(first_indices)
                for span in split_list_column(distinct):
                    block = _pack(
                        keys[span], counts[:, span], featuriser.vectors(distinct[span])
                    )
                    yield pa.RecordBatch.from_pylist([block], arrow_schema)

    hash_key = columns(key=f"xxhash64({featuriser.column})")
    prepared = featuriser.prepare(train).select(
        featuriser.column, *hash_key, *label_columns
    )
    return prepared.mapInArrow(pack_partition, schema)


def unpack_blocks(
    batches: Iterator[pa.RecordBatch], num_features: int
) -> Iterator[Block]:
    """Deserialise the blocks in one partition of the ``pack_blocks`` output."""
    for batch in batches:
        for block in batch.to_struct_array():
            vectors = SparseRows(
                np.frombuffer(block["lengths"].as_buffer(), np.int32),
                np.frombuffer(
                    block["indices"].as_buffer(), np.min_scalar_type(num_features)
                ),
                np.frombuffer(block["values"].as_buffer(), np.float32),
                num_features,
            )
            keys = np.frombuffer(block["keys"].as_buffer(), np.int64)
            counts = np.frombuffer(block["counts"].as_buffer(), np.uint16).reshape(
                -1, len(keys)
            )
            yield Block(
                vectors, keys, counts[0].astype(float), counts[1:].astype(float)
            )


def compute_block_totals(blocks: DataFrame, spec: LabelSpec) -> TrainingTotals:
    """Sum the entry, row and positive counts across all blocks."""
    count_columns = [
        "entry_count",
        *(f"totals[{index}]" for index in range(len(spec.labels) + 1)),
    ]
    sums = blocks.selectExpr(
        [f"coalesce(sum({name}), 0)" for name in count_columns]
    ).first()
    return TrainingTotals(sums[0], sums[1], list(sums[2:]))


def find_most_frequent_rows(blocks: DataFrame, num_features: int) -> FrequentRows:
    """Return the most frequent rows, based on the duplicate counts reported by each block."""
    aggregations = columns(
        copies="sum(copies)", indices="first(indices)", values="first(values)"
    )
    row_counts = blocks.select(inline("repeated")).groupBy("key").agg(*aggregations)
    top_rows = row_counts.orderBy(desc("copies"), "key").take(_MAX_REPEATED)
    vectors = np.zeros((len(top_rows), num_features))
    for vector, row in zip(vectors, top_rows):
        vector[row["indices"]] = row["values"]
    return FrequentRows([row.key for row in top_rows], vectors)
