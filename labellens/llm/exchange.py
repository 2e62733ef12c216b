"""Shuffle per-word records by packing them into array columns.

Documents have hundreds of words, and the overhead of one Spark row per word would far exceed its
few bytes of payload. Instead, each block of documents emits one packed row (a *parcel*) per shard,
whose array columns hold all of the block's records for that shard. Every record carries its own
document id, so results do not depend on how a retried task splits its rows into blocks.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from math import ceil
from types import SimpleNamespace as Records

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from labellens.llm.arrays import blocks, list_array, record_batch, find_run_starts
from labellens.llm.hashing import mix64
from labellens.runtime import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

# Target amount of input text per shard: about one million words.
TEXT_BYTES_PER_SHARD = 7_000_000

# Maximum number of shards that a task processes sequentially.
SHARDS_PER_TASK = 128

_NUMPY_TYPES = {
    "byte": np.int8,
    "int": np.int32,
    "long": np.int64,
    "double": np.float64,
}


def estimate_shard_count(docs_df: DataFrame) -> int:
    """Return a multiple of the shuffle partition count that lets each shard fit in memory."""
    text_bytes = docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs_df.sparkSession)
    return n_partitions * max(ceil(text_bytes / TEXT_BYTES_PER_SHARD / n_partitions), 1)


def release_memory() -> None:
    """Release freed memory to the OS, as the worker would otherwise retain it after the task."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_blocks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Batches],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``function`` to blocks of rows, each holding a few megabytes of ``column``."""

    def process_partition(batches: Batches) -> Batches:
        for block in blocks(batches, column):
            yield from function(block)
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def unpack(parcels: Iterable[pa.RecordBatch]) -> Records:
    """Flatten packed rows into one array per field."""
    table = pa.Table.from_batches(parcels).drop_columns("shard")
    return Records(
        **{name: pc.list_flatten(table[name]).to_numpy() for name in table.column_names}
    )


class Exchange:
    """A shuffle of packed records, defined by a shard count and each field's name and SQL type."""

    _column = staticmethod(list_array)
    _unpack = staticmethod(unpack)

    def __init__(self, shards: int, **fields: str) -> None:
        self.shards = shards
        self.fields = fields
        self.schema = ", ".join(
            [
                "shard int",
                *(f"{name} array<{sql_type}>" for name, sql_type in fields.items()),
            ]
        )

    def pack(self, partition_keys: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
        """Hash-partition records into one packed row per shard. Omitted fields are left empty."""
        shard_ids = (mix64(partition_keys).view(np.uint64) >> 32) * self.shards >> 32
        shard_ids = shard_ids.astype(np.min_scalar_type(self.shards))
        order = np.argsort(shard_ids, kind="stable")
        shard_starts = find_run_starts(shard_ids[order])
        offsets = np.append(shard_starts, len(order))
        columns = {"shard": shard_ids[order[shard_starts]].astype(np.int32)}
        for name, sql_type in self.fields.items():
            if name in values:
                field_values = values[name].astype(_NUMPY_TYPES[sql_type], copy=False)
                columns[name] = self._column(offsets, field_values[order])
            else:
                empty_values = np.empty(0, _NUMPY_TYPES[sql_type])
                columns[name] = self._column(np.zeros_like(offsets), empty_values)
        return record_batch(**columns)

    def stream(
        self,
        parcels: DataFrame,
        function: Callable[[Batches], Batches],
        schema: str,
        order: Sequence[Column] = (),
    ) -> DataFrame:
        """Shuffle packed rows and stream each shard through ``function``, sorted by ``order``."""

        def process_partition(batches: Batches) -> Batches:
            chunks = (
                batch.slice(start, end - start)
                for batch in batches
                for start, end in pairwise(
                    [*find_run_starts(batch["shard"].to_numpy()), len(batch)]
                )
            )
            for _, shard_batches in groupby(chunks, lambda chunk: chunk["shard"][0]):
                yield from function(shard_batches)
            release_memory()

        n_partitions = max(
            get_shuffle_partitions(parcels.sparkSession),
            ceil(self.shards / SHARDS_PER_TASK),
        )
        shuffled_df = parcels.repartitionById(n_partitions, col("shard") % n_partitions)
        return shuffled_df.sortWithinPartitions("shard", *order).mapInArrow(
            process_partition, schema
        )

    def reduce(
        self, parcels: DataFrame, function: Callable[[Records], Batches], schema: str
    ) -> DataFrame:
        """Shuffle packed rows and apply ``function`` to all records of each non-empty shard."""
        return self.stream(
            parcels, lambda shard_batches: function(self._unpack(shard_batches)), schema
        )


class RawExchange(Exchange):
    """An exchange that serialises fields as binary, which the JVM copies without decoding."""

    def __init__(self, shards: int, **fields: str) -> None:
        super().__init__(shards, **fields)
        self.schema = ", ".join(["shard int", *(f"{name} binary" for name in fields)])

    @staticmethod
    def _column(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
        byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, byte_offsets, pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def _unpack(self, parcels: Iterable[pa.RecordBatch]) -> Records:
        table = pa.Table.from_batches(parcels)
        records = Records()
        for name, sql_type in self.fields.items():
            buffers = []
            for chunk in table[name].cast(pa.large_binary()).chunks:
                _, offsets_buffer, data = chunk.buffers()
                byte_offsets = np.frombuffer(
                    offsets_buffer, np.int64, len(chunk) + 1, 8 * chunk.offset
                )
                buffers.append(data[byte_offsets[0] : byte_offsets[-1]])
            setattr(
                records, name, np.frombuffer(b"".join(buffers), _NUMPY_TYPES[sql_type])
            )
        return records
