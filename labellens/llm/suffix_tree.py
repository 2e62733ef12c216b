"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each node is a context: the words preceding a token. Its parent is the same context without the
oldest word, and the root is the empty context. A context is retained if it occurs repeatedly and
its next-word distribution diverges from its parent's, or if one of its descendants is retained.
Each token is scored using its longest retained context:

    p(w | root) = (c(w) + 1) / (N + V + 1)
    p(w | s)    = (max(c(s w) - d, 0) + d * kinds(s) * p(w | parent of s)) / c(s)

The tree grows with the corpus and stays distributed. A *branch* (a context and all its descendants)
is counted, pruned and used to score its tokens within a single shard. The few contexts that are too
frequent for one shard form the *trunk*: they are replicated to every task, and their counts are
partitioned by next word to avoid skew.

A text's log probability is a sum over the nodes on its tokens' paths. A single scan aggregates the
trunk's contribution and also looks up the probability estimates that the branches inherit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from math import ceil, log10
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    ln,
    octet_length,
    try_divide,
    when,
)

from labellens.llm.arrays import sizes_to_group_ids, record_batch, totals
from labellens.llm.exchange import (
    Batches,
    RawExchange,
    Records,
    map_blocks,
    estimate_shard_count,
)
from labellens.llm.frames import deduplicate_texts_by_id
from labellens.llm.hashing import combine_hashes, mix64
from labellens.llm.slots import KeyIndex, factorize
from labellens.llm.summaries import HOT_KEY_FRACTION, find_frequent_keys
from labellens.llm.weights import MAX_SHARED_ENTRIES, quantise_weights
from labellens.llm.words import Sentences, hash_ngrams, spaced_words
from labellens.runtime import checkpointed
from labellens.sources.workspace import Workspace, workspace

# Bit width of each field when a node's depth, parent ID and own ID are packed for the shuffle.
_NODE_BITS = 24

# A document's partial sums are grouped by account: one for the root, one for all nodes known to be
# retained, and one for each other trunk node, included only if it has a retained branch below it.
_ROOT, _RETAINED = 0, 2**_NODE_BITS - 1
_SUM_FIELDS = {
    "doc_id": "long",
    "account": "int",
    "n_tokens": "int",
    "n_known": "int",
    "score": "double",
}

_ESTIMATE_FIELDS = {"key": "long", "fitted": "double", "left_out": "double"}

# A context belongs to the trunk if it precedes this fraction of the tokens, or this many bytes'
# worth of tokens. This only affects where the context is tested, never whether it is tested.
_TRUNK_SHARE = 1e-3
_TRUNK_BYTES = 1_000_000

# Shuffle a large corpus in multiple passes, each over a subset of the keys, to limit disk usage.
_MAX_PASSES = 4
_BYTES_PER_PASS = 30_000_000
_NO_PASS = -1

_BATCHES_PER_PAYLOAD = 32


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and smoothing settings for the suffix tree.

    Attributes:
        max_depth: maximum context length in words.
        min_share: minimum fraction of training tokens that must follow a context; raise it for a
            smaller tree. By default, every context with the required two occurrences is tested.
        min_divergence: minimum gain of a context over its parent, in nats per token. Uses
            leave-one-out estimates, so memorising the training data yields no gain.
        discount: amount subtracted from each distinct next word's count and redistributed
            according to the parent's distribution.
    """

    max_depth: int = 3
    min_share: float = 0.0
    min_divergence: float = 0.02
    discount: float = 0.9

    def __post_init__(self) -> None:
        if self.max_depth < 1 or self.min_share < 0:
            raise ValueError(
                "The tree needs a positive depth, and a share that is not negative"
            )
        if not 0 < self.discount < 1:
            raise ValueError("The discount must lie between 0 and 1")


def _tokenise_sentences(texts: pa.Array, depth: int) -> Sentences:
    return Sentences.of(spaced_words(texts, lower=True), depth)


def _hash_contexts(
    sentences: Sentences, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Hash the ``depth`` tokens preceding each of the given positions in the token stream."""
    return hash_ngrams(
        [sentences.stream.take(positions - offset) for offset in range(depth, 0, -1)]
    )


def _get_partition_key(branch_keys: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each branch key, which determine its shard."""
    return branch_keys >> 32


def _count_transitions(
    train: DataFrame, max_depth: int, share: float, shards: int
) -> tuple[DataFrame, np.ndarray]:
    """Count the next-word transitions of frequent contexts.

    Returns ``(depth, parent, node, word, key, count)`` rows and an array of keys by node ID.
    """
    depths = range(1, max_depth + 1)

    def extract_context_keys(block: pa.RecordBatch) -> np.ndarray:
        sentences = _tokenise_sentences(block["text"], len(depths))
        positions, context_keys = sentences.places, []
        for depth in depths:
            context_keys.append(_hash_contexts(sentences, positions, depth))
            # Prune early: a hash bucket's count bounds that of its contexts and their descendants.
            buckets = context_keys[-1] & 0xFFFF
            is_frequent = np.bincount(buckets) >= len(sentences.places) * share / 2
            positions = positions[np.flatnonzero(is_frequent.take(buckets))]
        return np.concatenate(context_keys)

    frequent_keys = find_frequent_keys(
        train, extract_context_keys, share / len(depths), shards
    ).index.to_numpy()
    candidate_index = KeyIndex(frequent_keys)
    node_keys = np.append(0, frequent_keys)
    pair_exchange = RawExchange(shards, node="long", word="long", count="int")

    def emit_partial_counts(block: pa.RecordBatch) -> Batches:
        sentences = _tokenise_sentences(block["text"], len(depths))
        words, counts = np.unique(sentences.tokens(), return_counts=True)
        yield pair_exchange.pack(
            words, node=np.zeros_like(words), word=words, count=counts
        )
        positions = sentences.places
        parents = np.zeros_like(sentences.places)
        for depth in depths:
            nodes = candidate_index.find(_hash_contexts(sentences, positions, depth))
            active_idx = np.flatnonzero(nodes >= 0)
            positions = positions[active_idx]
            parents = parents[active_idx]
            nodes = nodes[active_idx] + 1
            packed_nodes = (depth << _NODE_BITS | parents) << _NODE_BITS | nodes
            words = sentences.stream[positions]
            parents = nodes
            pair_keys = combine_hashes(packed_nodes, words)
            unique_idx, group_ids = factorize(pair_keys)
            yield pair_exchange.pack(
                pair_keys[unique_idx],
                node=packed_nodes[unique_idx],
                word=words[unique_idx],
                count=np.bincount(group_ids),
            )

    def merge_counts(records: Records) -> Batches:
        unique_idx, group_ids = factorize(combine_hashes(records.node, records.word))
        depth_and_parent, nodes = np.divmod(records.node[unique_idx], 2**_NODE_BITS)
        depth, parents = np.divmod(depth_and_parent, 2**_NODE_BITS)
        counts = totals(group_ids, records.count.astype(np.int64))
        words = records.word[unique_idx]
        keys = np.where(depth > 0, combine_hashes(node_keys[nodes], words), words)
        yield record_batch(
            depth=depth, parent=parents, node=nodes, word=words, key=keys, count=counts
        )

    payloads_df = map_blocks(train, emit_partial_counts, pair_exchange.schema)
    schema = "depth long, parent long, node long, word long, key long, count long"
    return pair_exchange.reduce(payloads_df, merge_counts, schema), node_keys


def _smoothed_probability(
    depth: int, root_denominator: int, discount: float, left_out: int = 0
) -> Column:
    """Compute ``p(word | context)`` at ``depth`` from the columns produced by `_build_levels`.

    Args:
        root_denominator: ``N + V + 1``.
        left_out: 1 for the leave-one-out estimate, which excludes one occurrence of the word in
            this context from all counts.
    """
    probability = (col("count_0") + 1 - left_out) / (root_denominator - left_out)
    for level in range(1, depth + 1):
        count = col(f"count_{level}") - left_out
        total = col(f"total_{level}") - left_out
        n_distinct = col(f"kinds_{level}") - (count == 0).cast("int")
        mass = greatest(count - discount, lit(0)) + discount * n_distinct * probability
        probability = coalesce(try_divide(mass, total), lit(1 / root_denominator))
    return probability


def _build_levels(
    transitions_df: DataFrame, nodes_df: DataFrame, depth: int, ws: Workspace
) -> list[DataFrame]:
    """Return the transitions per depth, joined with the word's counts in all shorter contexts."""
    unigrams_df = transitions_df.where("depth = 0").selectExpr(
        "node", "word", "key", "count AS count_0"
    )
    levels = [ws.store(unigrams_df)]
    for level in range(1, depth + 1):
        node_stats_df = nodes_df.selectExpr(
            "node", f"total AS total_{level}", f"kinds AS kinds_{level}"
        )
        level_df = transitions_df.where(f"depth = {level}").join(
            broadcast(node_stats_df), "node"
        )
        parent_df = levels[-1].drop("key").withColumnRenamed("node", "parent")
        joined_df = level_df.join(parent_df, ["parent", "word"])
        levels.append(
            ws.store(
                joined_df.drop("parent", "depth").withColumnRenamed(
                    "count", f"count_{level}"
                )
            )
        )
    return levels


class _BranchPoints(NamedTuple):
    """The point at which each token's context path leaves the trunk.

    Attributes:
        depth, stem: length and key of each token's longest trunk context.
        transition: key of that context followed by the token.
        branch: key of the next longer context, unless the stem is already at maximum depth.
    """

    depth: np.ndarray
    stem: np.ndarray
    transition: np.ndarray
    branch: np.ndarray

    @classmethod
    def of(cls, ngrams: list[np.ndarray], trunk_index: KeyIndex) -> _BranchPoints:
        """Traverse the trunk. ``ngrams`` holds the context words, oldest first, then the tokens."""
        *history, words = ngrams
        depth, stem = np.zeros((2, len(words)), np.int64)
        transition = words.copy()
        branch = history[-1].copy()
        in_trunk_idx = active_idx = np.flatnonzero(trunk_index.find(branch) >= 0)
        for length in range(1, len(ngrams)):
            depth[active_idx], stem[active_idx] = length, branch[active_idx]
            if length < len(history):
                child_keys = hash_ngrams(
                    [tokens[active_idx] for tokens in history[-length - 1 :]]
                )
                branch[active_idx] = child_keys
                active_idx = active_idx[trunk_index.find(child_keys) >= 0]
        transition[in_trunk_idx] = combine_hashes(
            stem[in_trunk_idx], words[in_trunk_idx]
        )
        return cls(depth, stem, transition, branch)


def _pack_by_key(df: DataFrame, exchange: RawExchange) -> DataFrame:
    """Pack rows into shuffle payloads, partitioned by ``key``."""

    def pack_batches(batches: Batches) -> Batches:
        for batch_group in batched(batches, _BATCHES_PER_PAYLOAD):
            table = pa.Table.from_batches(batch_group)
            fields = {name: table[name].to_numpy() for name in table.column_names}
            yield exchange.pack(fields["key"], **fields)

    return df.mapInArrow(pack_batches, exchange.schema)


def _evaluate_branches(
    ngrams: list[np.ndarray],
    training: np.ndarray,
    branch_points: _BranchPoints,
    estimates: list[np.ndarray],
    min_count: float,
    settings: TreeSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and prune a set of branches, given all of their tokens.

    Returns, for each token, whether its branch is retained and the score that the branch adds.

    Args:
        training: whether each token contributes to the training counts.
        estimates: each training token's fitted and leave-one-out probabilities in its stem.
    """
    (*history, words), (fitted, left_out), discount = (
        ngrams,
        estimates,
        settings.discount,
    )
    is_active, levels = np.ones(len(words), bool), []
    for depth in range(1, len(ngrams)):
        token_idx = np.flatnonzero(is_active & (branch_points.depth < depth))
        context_keys = hash_ngrams(
            [tokens.take(token_idx) for tokens in history[-depth:]]
        )
        unique_node_idx, node_ids = factorize(context_keys)
        node_counts = np.bincount(node_ids, training[token_idx])
        is_active[token_idx] = is_frequent = (node_counts >= min_count).take(node_ids)
        frequent_idx = np.flatnonzero(is_frequent)
        token_idx, node_ids = token_idx.take(frequent_idx), node_ids.take(frequent_idx)
        unique_idx, pair_ids = factorize(
            combine_hashes(context_keys.take(frequent_idx), words.take(token_idx))
        )
        count = np.bincount(pair_ids, training[token_idx])
        pair_nodes = node_ids[unique_idx]
        pair_token_idx = token_idx[unique_idx]
        total = node_counts[pair_nodes]
        n_distinct = np.bincount(pair_nodes, count > 0)[pair_nodes]

        backoff_mass = discount * (n_distinct - (count == 1)) * left_out[pair_token_idx]
        pair_left_out = (np.maximum(count - 1 - discount, 0) + backoff_mass) / (
            total - 1
        )
        divergence_terms = quantise_weights(
            count / total * np.log(pair_left_out / left_out[pair_token_idx])
        )
        is_divergent = (
            totals(pair_nodes, divergence_terms, len(unique_node_idx))
            >= settings.min_divergence
        )
        factor = (
            np.maximum(count - discount, 0) / fitted[pair_token_idx]
            + discount * n_distinct
        ) / total
        fitted[token_idx] *= factor[pair_ids]
        left_out[token_idx] = pair_left_out[pair_ids]
        levels.append(
            (
                token_idx,
                node_ids,
                is_divergent,
                quantise_weights(np.log10(factor))[pair_ids],
            )
        )

    in_retained_branch = np.zeros(len(words), bool)
    scores = np.zeros(len(words))
    for token_idx, node_ids, is_retained, gains in reversed(levels):
        is_retained[node_ids[in_retained_branch[token_idx]]] = True
        in_retained_branch[token_idx] = in_retained_node = is_retained[node_ids]
        scores[token_idx] += gains * in_retained_node
    return in_retained_branch, scores


def _build_trunk_entries(
    levels: list[DataFrame],
    accounts_df: DataFrame,
    root_denominator: int,
    discount: float,
) -> DataFrame:
    """Build a lookup table with one entry per known word and trunk transition.

    ``weight`` is the entry's score contribution to its ``account``. ``fitted`` and ``left_out`` are
    the fitted and leave-one-out probabilities that a branch inherits.
    """
    entry_dfs = []
    for depth, level_df in enumerate(levels):
        count = col(f"count_{depth}")
        weight = F.log10(count + 1)
        if depth:
            backoff_mass = (
                discount
                * col(f"kinds_{depth}")
                * _smoothed_probability(depth - 1, root_denominator, discount)
            )
            weight = F.log10(1 + (count - discount) / backoff_mass)
        entry_dfs.append(
            level_df.join(broadcast(accounts_df), "node").select(
                "key",
                "account",
                count.alias("seen"),
                weight.alias("weight"),
                _smoothed_probability(depth, root_denominator, discount).alias(
                    "fitted"
                ),
                _smoothed_probability(depth, root_denominator, discount, 1).alias(
                    "left_out"
                ),
            )
        )
    return reduce(DataFrame.union, entry_dfs)


def _should_broadcast(entries_df: DataFrame) -> Column:
    """Return a predicate for entries frequent enough to broadcast; the rest use a shuffle join."""
    capacity, count_threshold = MAX_SHARED_ENTRIES, 1
    histogram = entries_df.where("seen > 1").groupBy("seen").count().collect()
    for frequency, n_entries in sorted(histogram, reverse=True):
        if (capacity := capacity - n_entries) < 0:
            count_threshold = frequency
            break
    return col("seen") > count_threshold


class _BroadcastEntries(NamedTuple):
    """Lookup table of frequent entries. Each column ends with a neutral default for missing keys."""

    index: KeyIndex
    weight: np.ndarray
    fitted: np.ndarray
    left_out: np.ndarray

    @classmethod
    def of(cls, entries_df: DataFrame) -> _BroadcastEntries:
        """Collect a bounded subset of the `_build_trunk_entries` output to the driver."""
        table = entries_df.drop("account").toArrow()
        order = np.argsort(-table["seen"].to_numpy())
        columns = (table[name].to_numpy()[order] for name in ("key", *cls._fields[1:]))
        index = KeyIndex(next(columns))
        weight = np.append(quantise_weights(next(columns)), 0)
        return cls(index, weight, *(np.append(column, 1) for column in columns))


def _find_divergent_nodes(
    levels: list[DataFrame], root_denominator: int, settings: TreeSettings
) -> np.ndarray:
    """Return the IDs of the trunk nodes that pass the divergence test."""
    divergence_dfs = []
    for depth in range(1, settings.max_depth + 1):
        node_prob, parent_prob = (
            _smoothed_probability(d, root_denominator, settings.discount, 1)
            for d in (depth, depth - 1)
        )
        divergence = F.sum(
            col(f"count_{depth}") / col(f"total_{depth}") * ln(node_prob / parent_prob)
        )
        divergence_dfs.append(
            levels[depth].groupBy("node").agg(divergence.alias("divergence"))
        )
    divergent_df = reduce(DataFrame.union, divergence_dfs).where(
        col("divergence") >= settings.min_divergence
    )
    return divergent_df.toArrow()["node"].to_numpy()


def _mark_ancestors(
    nodes: pd.DataFrame, is_selected: pd.Series, max_depth: int
) -> pd.Series:
    """Extend the ``is_selected`` mask to all ancestors of the selected nodes."""
    for _ in range(max_depth):
        is_selected = is_selected | nodes.node.isin(nodes.parent[is_selected])
    return is_selected


@dataclass(frozen=True)
class _Trunk:
    """Trunk lookup data and partitioning settings, available to every task.

    Attributes:
        index: maps each non-root context key to its array position.
        account: the account that each context contributes to, by position.
        backoff: log10 backoff weight of each context, by position.
        floor: log10 probability of an out-of-vocabulary word at the root.
    """

    index: KeyIndex
    account: np.ndarray
    backoff: np.ndarray
    floor: float
    shared: Broadcast[_BroadcastEntries]
    shards: int
    passes: int


def _sum_by_account(
    row_idx: np.ndarray, ids: np.ndarray, account: np.ndarray, **values: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum ``values`` by account and row of ``ids``. Omitted `_SUM_FIELDS` columns default to 0."""
    unique_idx, group_ids = factorize(mix64(row_idx << _NODE_BITS | account))
    sums = dict.fromkeys(_SUM_FIELDS, np.zeros(len(unique_idx), np.int32))
    sums |= {"doc_id": ids[row_idx[unique_idx]], "account": account[unique_idx]}
    return sums | {name: totals(group_ids, column) for name, column in values.items()}


def _look_up_trunk_entries(
    docs: DataFrame, trunk: _Trunk, rare: DataFrame, max_depth: int
) -> DataFrame:
    """Look up every token in the broadcast and ``rare`` entries.

    Returns shuffle payloads tagged with a pass ID in ``part``. Each pass gets the rare estimates
    that its branches inherit, and `_NO_PASS` marks the per-document sums.
    """
    request_fields = {
        "wanted": "long",
        "asker": "long",
        "branch": "int",
        "part": "byte",
    }
    entry_fields = {**_ESTIMATE_FIELDS, "weight": "double", "adds_to": "int"}
    lookup_exchange = RawExchange(
        trunk.shards, **request_fields, **entry_fields, **_SUM_FIELDS
    )
    response_exchange = RawExchange(trunk.shards, **_ESTIMATE_FIELDS, **_SUM_FIELDS)

    def emit_sums_and_requests(block: pa.RecordBatch) -> Batches:
        broadcast_entries = trunk.shared.value
        sentences = _tokenise_sentences(block["text"], max_depth + 1)
        ids = block["doc_id"].to_numpy()
        training = block["training"].to_numpy() == 1
        positions = sentences.places
        row_idx = sizes_to_group_ids(sentences.counts)
        keys = sentences.tokens()
        nodes = None
        for depth in range(max_depth + 1):
            entry_idx = broadcast_entries.index.find(keys)
            weights = broadcast_entries.weight.take(entry_idx)
            missing_idx = np.flatnonzero(entry_idx < 0)
            if depth:
                score = weights + trunk.backoff[nodes]
                sums = _sum_by_account(row_idx, ids, trunk.account[nodes], score=score)
            else:
                sums = {
                    "doc_id": ids,
                    "account": np.full(len(ids), _ROOT),
                    "n_tokens": sentences.counts,
                    "n_known": sentences.counts
                    - np.bincount(row_idx[missing_idx], minlength=len(ids)),
                    "score": quantise_weights(sentences.counts * trunk.floor)
                    + totals(row_idx, weights),
                }
            yield lookup_exchange.pack(sums["doc_id"], **sums)

            child_keys = _hash_contexts(sentences, positions, depth + 1)
            nodes = trunk.index.find(child_keys)
            request_rows = row_idx[missing_idx]
            needs_estimate = (
                (nodes[missing_idx] < 0) & training[request_rows] & (depth < max_depth)
            )
            pass_ids = np.where(
                needs_estimate,
                sentences.stream[positions[missing_idx] - 1] % trunk.passes,
                _NO_PASS,
            )
            lookup_keys = keys[missing_idx]
            partition_keys = (
                _get_partition_key(child_keys[missing_idx]) * needs_estimate
            )
            yield lookup_exchange.pack(
                lookup_keys,
                wanted=lookup_keys,
                asker=ids[request_rows],
                branch=partition_keys,
                part=pass_ids,
            )

            active_idx = np.flatnonzero(nodes >= 0)
            positions = positions[active_idx]
            row_idx = row_idx[active_idx]
            nodes = nodes[active_idx]
            keys = combine_hashes(child_keys[active_idx], sentences.stream[positions])

    def pack_response(
        pass_id: int, partition_keys: np.ndarray, **fields: np.ndarray
    ) -> pa.RecordBatch:
        payloads = response_exchange.pack(
            partition_keys.astype(np.int64, copy=False), **fields
        )
        return payloads.append_column(
            "part", pa.array(np.full(len(payloads), pass_id, np.int32))
        )

    def resolve_requests(records: Records) -> Batches:
        fields = vars(records)
        entry_idx = KeyIndex(records.key).find(records.wanted)
        is_matched = entry_idx >= 0
        for pass_id in range(trunk.passes):
            request_idx = np.flatnonzero(is_matched & (records.part == pass_id))
            yield pack_response(
                pass_id,
                records.branch[request_idx],
                **{n: fields[n][entry_idx[request_idx]] for n in _ESTIMATE_FIELDS},
            )
        account = records.adds_to[entry_idx[is_matched]]
        matched_sums = {
            "doc_id": records.asker[is_matched],
            "account": account,
            "n_tokens": np.zeros_like(account),
            "n_known": account == _ROOT,
            "score": quantise_weights(records.weight)[entry_idx[is_matched]],
        }
        sums = {
            name: np.concatenate([fields[name], matched_sums[name]])
            for name in _SUM_FIELDS
        }
        yield pack_response(_NO_PASS, sums["doc_id"], **sums)

    entries_df = _pack_by_key(
        rare.drop("seen").withColumnRenamed("account", "adds_to"), lookup_exchange
    )
    payloads_df = entries_df.union(
        map_blocks(docs, emit_sums_and_requests, lookup_exchange.schema)
    )
    return lookup_exchange.reduce(
        payloads_df, resolve_requests, f"{response_exchange.schema}, part int"
    )


def _aggregate_trunk_sums(responses_df: DataFrame, shards: int) -> DataFrame:
    """Aggregate the trunk's partial sums into one `_SUM_FIELDS` row per document and account."""

    def merge_sums(records: Records) -> Batches:
        fields = dict(vars(records))
        ids = fields.pop("doc_id")
        unique_idx, row_idx = factorize(mix64(ids))
        yield record_batch(**_sum_by_account(row_idx, ids[unique_idx], **fields))

    payloads_df = responses_df.where(col("part") == _NO_PASS).select(
        "shard", *_SUM_FIELDS
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _SUM_FIELDS.items())
    return RawExchange(shards, **_SUM_FIELDS).reduce(payloads_df, merge_sums, schema)


def _compute_branch_scores(
    docs: DataFrame,
    trunk: _Trunk,
    responses_df: DataFrame,
    min_count: float,
    settings: TreeSettings,
    ws: Workspace,
) -> DataFrame:
    """Return partial ``(doc_id, score)`` rows that sum to each document's branch score.

    Additional rows list each ``stem``: a trunk context that is the parent of a retained branch.
    """
    max_depth = settings.max_depth
    token_fields = {f"token_{position}": "long" for position in range(max_depth + 1)}
    branch_exchange = RawExchange(
        trunk.shards, doc_id="long", training="byte", **token_fields, **_ESTIMATE_FIELDS
    )
    doc_exchange = RawExchange(trunk.shards, doc_id="long", score="double", stem="long")

    def emit_ngrams(block: pa.RecordBatch, pass_id: int) -> Batches:
        sentences = _tokenise_sentences(block["text"], max_depth)
        # All contexts in a branch end in the same word, so a branch is never split across passes.
        selected_idx = np.flatnonzero(
            sentences.tokens(back=1) % trunk.passes == pass_id
        )
        positions = sentences.places.take(selected_idx)
        row_idx = sizes_to_group_ids(
            np.diff(
                np.searchsorted(selected_idx, np.cumsum(sentences.counts)), prepend=0
            )
        )
        ngrams = [
            sentences.stream.take(positions - offset)
            for offset in range(max_depth, -1, -1)
        ]
        branch_points = _BranchPoints.of(ngrams, trunk.index)
        in_branch_idx = np.flatnonzero(branch_points.depth < max_depth)
        fields = {
            name: tokens.take(in_branch_idx)
            for name, tokens in zip(token_fields, ngrams)
        }
        fields |= {
            name: block[name].to_numpy()[row_idx[in_branch_idx]]
            for name in ("doc_id", "training")
        }
        yield branch_exchange.pack(
            _get_partition_key(branch_points.branch[in_branch_idx]), **fields
        )

    def look_up_estimates(
        transition_keys: np.ndarray, responses: Records
    ) -> list[np.ndarray]:
        broadcast_entries = trunk.shared.value
        entry_idx = broadcast_entries.index.find(transition_keys)
        # Transitions unseen in training only get backoff weights, so they need no estimate.
        fitted = broadcast_entries.fitted.take(entry_idx)
        left_out = broadcast_entries.left_out.take(entry_idx)
        missing_idx = np.flatnonzero(entry_idx < 0)
        response_idx = KeyIndex(responses.key).find(transition_keys[missing_idx])
        missing_idx = missing_idx[response_idx >= 0]
        response_idx = response_idx[response_idx >= 0]
        fitted[missing_idx], left_out[missing_idx] = (
            responses.fitted[response_idx],
            responses.left_out[response_idx],
        )
        return [fitted, left_out]

    def score_branches(records: Records) -> Batches:
        ngrams = [vars(records)[name] for name in token_fields]
        branch_points = _BranchPoints.of(ngrams, trunk.index)
        estimates = look_up_estimates(branch_points.transition, records)
        is_retained, scores = _evaluate_branches(
            ngrams, records.training, branch_points, estimates, min_count, settings
        )
        ids = records.doc_id[is_retained]
        unique_idx, group_ids = factorize(mix64(ids))
        yield doc_exchange.pack(
            ids[unique_idx],
            doc_id=ids[unique_idx],
            score=totals(group_ids, scores[is_retained]),
        )
        stems = pd.unique(branch_points.stem[is_retained & (branch_points.depth > 0)])
        yield doc_exchange.pack(stems, stem=stems)

    def merge_scores(records: Records) -> Batches:
        group_ids, ids = pd.factorize(records.doc_id)
        scores = totals(group_ids, records.score)
        stems = np.unique(records.stem)
        yield record_batch(
            doc_id=ids, score=scores, stem=pa.nulls(len(ids), pa.int64())
        )
        null_ids = pa.nulls(len(stems), pa.int64())
        yield record_batch(doc_id=null_ids, score=np.zeros(len(stems)), stem=stems)

    pass_dfs = []
    for pass_id in range(trunk.passes):
        estimates_df = responses_df.where(col("part") == pass_id).select(
            "shard", *_ESTIMATE_FIELDS
        )
        ngrams_df = map_blocks(
            docs, partial(emit_ngrams, pass_id=pass_id), branch_exchange.schema
        )
        payloads_df = ngrams_df.unionByName(estimates_df, allowMissingColumns=True)
        partial_scores_df = branch_exchange.reduce(
            payloads_df, score_branches, doc_exchange.schema
        )
        scores_df = doc_exchange.reduce(
            partial_scores_df, merge_scores, "doc_id long, score double, stem long"
        )
        pass_dfs.append(ws.store(scores_df))
    return reduce(DataFrame.union, pass_dfs)


def _fit_tree(
    docs: DataFrame, settings: TreeSettings, ws: Workspace
) -> tuple[DataFrame, int]:
    """Fit a tree on all ``training`` texts.

    Returns the `_SUM_FIELDS` rows for its retained nodes and the training token count ``N``.
    """
    spark = docs.sparkSession
    train = docs.where("training = 1").select("text")
    max_depth = settings.max_depth
    shards = estimate_shard_count(docs)
    byte_length = octet_length("text")
    text_bytes, train_bytes = docs.agg(
        F.sum(byte_length), F.sum(byte_length * col("training"))
    ).first()
    share = max(
        min(_TRUNK_SHARE, _TRUNK_BYTES / (train_bytes or 1)),
        HOT_KEY_FRACTION * max_depth,
    )
    with workspace(spark) as levels_ws:
        with workspace(spark) as counts_ws:
            counts_df, node_keys = _count_transitions(train, max_depth, share, shards)
            transitions_df = counts_ws.store(counts_df)
            agg_exprs = F.sum("count").alias("total"), F.count("*").alias("kinds")
            node_stats_df = counts_ws.store(
                transitions_df.groupBy("node", "parent").agg(*agg_exprs)
            )
            train_tokens, vocab_size = node_stats_df.where("node = 0").select(
                "total", "kinds"
            ).first() or (0, 0)
            root_denominator = train_tokens + vocab_size + 1
            min_count = max(settings.min_share * train_tokens, 2)
            frequent_df = node_stats_df.where(
                col("total") >= max(share * train_tokens, min_count)
            )
            levels = _build_levels(transitions_df, frequent_df, max_depth, levels_ws)
            nodes = frequent_df.where("node > 0").toArrow().to_pandas()
        nodes["key"] = node_keys[nodes.node]
        is_divergent = nodes.node.isin(
            _find_divergent_nodes(levels, root_denominator, settings)
        )
        account = np.where(
            _mark_ancestors(nodes, is_divergent, max_depth), _RETAINED, nodes.node
        )
        accounts_df = spark.createDataFrame(
            pa.table(
                {"node": np.append(0, nodes.node), "account": np.append(_ROOT, account)}
            )
        )
        entries_df = _build_trunk_entries(
            levels, accounts_df, root_denominator, settings.discount
        )
        is_broadcast = _should_broadcast(entries_df)
        trunk = _Trunk(
            index=KeyIndex(nodes.key.to_numpy()),
            account=account,
            backoff=quantise_weights(
                np.log10(settings.discount * nodes.kinds / nodes.total).to_numpy()
            ),
            floor=-log10(root_denominator),
            shared=spark.sparkContext.broadcast(
                _BroadcastEntries.of(entries_df.where(is_broadcast))
            ),
            shards=shards,
            passes=min(ceil((text_bytes or 1) / _BYTES_PER_PASS), _MAX_PASSES),
        )
        lookup_results_df = _look_up_trunk_entries(
            docs, trunk, entries_df.where(~is_broadcast), max_depth
        )
        responses_df = ws.store(lookup_results_df, ["part"])
    branches_df = _compute_branch_scores(
        docs, trunk, responses_df, min_count, settings, ws
    )
    trunk.shared.destroy()
    stems = branches_df.select("stem").dropna().distinct().toArrow()["stem"].to_numpy()
    branch_ancestors = nodes.node[
        _mark_ancestors(nodes, nodes.key.isin(stems), max_depth)
    ]
    retained_accounts_df = spark.createDataFrame(
        pa.table({"account": np.append([_ROOT, _RETAINED], branch_ancestors)})
    )
    trunk_sums_df = _aggregate_trunk_sums(responses_df, shards).join(
        broadcast(retained_accounts_df), "account", "left_semi"
    )
    branch_scores_df = branches_df.where("stem IS NULL").drop("stem")
    return (
        trunk_sums_df.unionByName(branch_scores_df, allowMissingColumns=True),
        train_tokens,
    )


def score_texts(
    docs: DataFrame, is_training: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit a tree on documents whose ``doc_id`` satisfies ``is_training``, and score all documents.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended per
    text. The result has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the text's log10 probability under the root alone (``base_score``) and
    under the full tree (``score``).

    A null or empty text contains only the end token. With no training text, both scores are 0. Rows
    with a null ID are dropped, duplicate IDs are deduplicated by keeping the maximum text, and
    other columns are ignored.
    """
    docs = deduplicate_texts_by_id(docs)
    with workspace(docs.sparkSession) as ws:
        flagged_df = docs.withColumn("training", when(is_training, 1).otherwise(0))
        sums_df, train_tokens = _fit_tree(flagged_df, settings, ws)
        scores_df = sums_df.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            F.sum(when(col("account") == _ROOT, col("score"))).alias("base_score"),
            F.sum("score").alias("score"),
        )
        return checkpointed(ws.store(scores_df))
