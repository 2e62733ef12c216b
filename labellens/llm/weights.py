"""Distributed join of a corpus's n-grams with a model that is too large for one machine.

The language models in this package are stored so that a text's log probability is a plain sum: one
weight for each of its n-grams found in the model (Heafield et al., 2012). A document's n-grams
therefore never need to be regrouped after the join. Each model shard pre-aggregates the matched
weights, and only these partial sums are shuffled by document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched, chain
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from labellens.llm.arrays import record_batch, totals
from labellens.llm.exchange import Batches, Exchange, Records, map_blocks, unpack
from labellens.runtime import get_shuffle_partitions

# Broadcast at most this many of the most frequent entries, so hot keys do not skew the shards.
MAX_SHARED_ENTRIES = 2**20
MIN_BROADCAST_COUNT = 4

ENTRIES_PER_SHARD = 1_000_000
DOCUMENTS_PER_SHARD = 5_000
_BATCHES_PER_PAYLOAD = 32

# Multiples of this step sum exactly, so a score does not depend on the number of shards.
_QUANTISATION_STEP = 2.0**-36


class NgramLookups(NamedTuple):
    """The n-gram keys to look up in a model for a block of texts.

    Attributes:
        keys, rows: The key of each n-gram occurrence and the index of its source row in the block.
        base: Optional initial per-row values for each sum column, before weights are added.
    """

    keys: np.ndarray
    rows: np.ndarray
    base: dict[str, np.ndarray]


def quantise_weights(values: np.ndarray) -> np.ndarray:
    """Round weights so that their sum is exact and independent of summation order."""
    return np.rint(values / _QUANTISATION_STEP) * _QUANTISATION_STEP


def _sum_by_doc(
    ids: np.ndarray, values: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    groups, doc_ids = pd.factorize(ids)
    return {"doc_id": doc_ids} | {
        name: totals(groups, column) for name, column in values.items()
    }


def sum_weights(
    docs: DataFrame,
    model: DataFrame,
    build_lookups: Callable[[pa.Array], NgramLookups],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Return ``doc_id`` and, for each of ``sum_columns``, the base value plus the n-gram weights.

    Args:
        docs: Documents with ``doc_id`` and ``text``, one row per id.
        model: A materialised table with a unique ``key``, its training frequency ``seen``, and
            weight columns for any subset of ``sum_columns``.
    """
    weight_columns = [name for name in sum_columns if name in model.columns]
    entry_count, total_seen = model.agg(count("*"), F.sum("seen")).first()
    is_frequent = col("seen") >= max(
        MIN_BROADCAST_COUNT, (total_seen or 0) / MAX_SHARED_ENTRIES
    )
    frequent = (
        model.where(is_frequent).select("key", *weight_columns).toArrow().to_pandas()
    )
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        quantise_weights(frequent.set_index("key"))
    )

    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_shards = max(num_partitions, ceil(entry_count / ENTRIES_PER_SHARD))
    partial_fields = {"doc_id": "long", **dict.fromkeys(sum_columns, "double")}
    entry_fields = {
        "entry": "long",
        **{f"entry_{name}": "double" for name in weight_columns},
    }
    by_key = Exchange(
        num_shards, key="long", asker="long", **entry_fields, **partial_fields
    )
    by_doc = Exchange(
        max(num_partitions, docs.count() // DOCUMENTS_PER_SHARD), **partial_fields
    )

    def pack_entries(batches: Batches) -> Batches:
        for group in batched(batches, _BATCHES_PER_PAYLOAD):
            table = pa.Table.from_batches(group)
            weights = {
                f"entry_{name}": quantise_weights(table[name].to_numpy())
                for name in weight_columns
            }
            yield by_key.pack(
                table["key"].to_numpy(), entry=table["key"].to_numpy(), **weights
            )

    def emit_sums_and_lookups(block: pa.RecordBatch) -> Batches:
        ids, (keys, rows, base) = block["doc_id"].to_numpy(), build_lookups(
            block["text"]
        )
        positions = broadcast_weights.value.index.get_indexer(keys)
        hits = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(positions < 0)
        local_sums = {
            name: quantise_weights(base.get(name, np.zeros(len(ids))))
            for name in sum_columns
        }
        for name in weight_columns:
            local_sums[name] += totals(
                rows[hits],
                broadcast_weights.value[name].to_numpy()[positions[hits]],
                len(ids),
            )
        yield by_key.pack(ids, doc_id=ids, **local_sums)
        yield by_key.pack(keys[misses], key=keys[misses], asker=ids[rows[misses]])

    def join_shard(batches: Batches) -> Batches:
        entry_batches = []
        for batch in batches:
            entry_batches.append(batch)
            if not len(batch["entry"][-1]):
                break
        shard = unpack(entry_batches)
        index = pd.Index(shard.entry)
        for records in chain([shard], (unpack([batch]) for batch in batches)):
            yield by_doc.pack(
                records.doc_id, **{name: vars(records)[name] for name in partial_fields}
            )
            positions = index.get_indexer(records.key)
            doc_ids, positions = (
                records.asker[positions >= 0],
                positions[positions >= 0],
            )
            doc_sums = _sum_by_doc(
                doc_ids,
                {n: vars(shard)[f"entry_{n}"][positions] for n in weight_columns},
            )
            zero_sums = dict.fromkeys(sum_columns, np.zeros(len(doc_sums["doc_id"])))
            yield by_doc.pack(doc_sums["doc_id"], **zero_sums | doc_sums)

    def merge_partial_sums(records: Records) -> Batches:
        yield record_batch(
            **_sum_by_doc(records.doc_id, {n: vars(records)[n] for n in sum_columns})
        )

    rare_entries = (
        model.where(~is_frequent)
        .select("key", *weight_columns)
        .mapInArrow(pack_entries, by_key.schema)
    )
    payloads = rare_entries.union(
        map_blocks(docs, emit_sums_and_lookups, by_key.schema)
    )
    # Sort model entries first, so each shard can index them in memory and then stream the lookups.
    partial_sums = by_key.stream(
        payloads, join_shard, by_doc.schema, order=[size("entry") == 0]
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in partial_fields.items()
    )
    return by_doc.reduce(partial_sums, merge_partial_sums, schema)
