"""Bounded-size key summaries (heavy hitters and Bloom filters) that can be sent to every task."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from labellens.llm.arrays import factorize_sorted, record_batch, totals
from labellens.llm.exchange import Batches, Exchange, Records, map_blocks
from labellens.sources.workspace import workspace

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]

# At most about a million keys (16 MB including counts) can reach half this fraction.
HOT_KEY_FRACTION = 2e-6

# Cap a Bloom filter at 2 ** 21 cells of 64 bits each (16 MB).
_MAX_CELL_BITS = 21
_BLOOM_BIT_SHIFTS = (46, 52, 58)


def find_frequent_keys(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    min_fraction: float,
    shards: int,
    min_per_block: int = 1,
) -> pd.Series:
    """Return lower-bound counts for keys that make up at least ``min_fraction`` of all occurrences.

    Some less frequent keys may also be returned. Each block emits the keys that reach half of
    ``min_fraction`` locally. A key is therefore undercounted by less than half of ``min_fraction``
    overall, so no frequent key is missed, and at most ``2 / min_fraction`` keys are collected
    regardless of corpus size.
    """
    count_exchange = Exchange(shards, key="long", count="long", block_size="long")

    def emit_partial_counts(block: pa.RecordBatch) -> Batches:
        keys, counts = np.unique(extract_keys(block), return_counts=True)
        block_size = counts.sum(keepdims=True)
        is_frequent = counts >= max(block_size[0] * min_fraction / 2, min_per_block)
        yield count_exchange.pack(
            keys[is_frequent], key=keys[is_frequent], count=counts[is_frequent]
        )
        yield count_exchange.pack(block_size, block_size=block_size)

    def merge_counts(records: Records) -> Batches:
        unique_idx, group_ids = factorize_sorted(records.key)
        yield record_batch(
            key=records.key[unique_idx], count=totals(group_ids, records.count)
        )
        yield record_batch(
            key=pa.nulls(1, pa.int64()), count=records.block_size.sum(keepdims=True)
        )

    payloads_df = map_blocks(
        docs.select("text"), emit_partial_counts, count_exchange.schema
    )
    with workspace(docs.sparkSession) as ws:
        counts_df = ws.store(
            count_exchange.reduce(payloads_df, merge_counts, "key long, count long")
        )
        total = counts_df.where("key IS NULL").agg(F.sum("count")).first()[0] or 0
        frequent_keys = (
            counts_df.where("key IS NOT NULL")
            .where(col("count") >= total * min_fraction / 2)
            .toArrow()
        )
    return pd.Series(
        frequent_keys["count"].to_numpy(), frequent_keys["key"].to_numpy()
    ).sort_index()


def find_hot_keys(
    docs: DataFrame, extract_keys: KeyExtractor, shards: int
) -> pd.Series:
    """Return lower-bound counts for repeated keys that could skew a shard.

    Any other key occurs at most once per block, plus a millionth of all occurrences.
    """
    return find_frequent_keys(
        docs, extract_keys, HOT_KEY_FRACTION, shards, min_per_block=2
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter for dropping most non-matching rows before a join.

    The false positive rate climbs beyond about ten million keys, but there are no false negatives.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a hash column of a materialised DataFrame."""
        cells = np.zeros(
            2 ** min((8 * df.count()).bit_length(), _MAX_CELL_BITS), np.int64
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(({column} >> {shift}) & 63))"
            for shift in _BLOOM_BIT_SHIFTS
        )
        by_cell = df.groupBy(expr(f"int({column} & {len(cells) - 1}) AS cell"))
        cell_masks = by_cell.agg(expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that the filter might contain."""
        cells = self.cells.take(keys & (len(self.cells) - 1))
        might_contain = 1
        for shift in _BLOOM_BIT_SHIFTS:
            might_contain &= cells >> ((keys >> shift) & 63)
        return np.flatnonzero(might_contain)
