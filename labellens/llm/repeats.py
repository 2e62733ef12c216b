"""Substring deduplication using a compacted de Bruijn graph of the corpus.

Each k-mer of words is an edge from its first k - 1 words to its last k - 1 words, and a document is
a walk along these edges. A repeated window can only contain edges that occur more than once, so:

1. Count the edges and extract the *runs* of consecutive repeated edges from each document.
2. Mark a node as a *junction* if runs start or end there, or traverse it in different ways.
3. Join with the junctions to split the runs into non-branching paths (unitigs). Such a path is
   always traversed in full, so each occurrence is compacted into one span regardless of length.
4. Verify the candidates. Repeated edges do not imply a repeated walk, since each half may match a
   different source. Every long path and every window that crosses a junction is therefore hashed at
   its source position, and kept only if the same words also occur at another position.

Steps 1 and 2 use short fingerprints, whose collisions only add candidates. Step 4 uses 128 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from labellens.llm.arrays import (
    factorize_sorted,
    list_array,
    sizes_to_group_ids,
    concat_ranges,
    record_batch,
    find_run_starts,
)
from labellens.llm.exchange import (
    Batches,
    Exchange,
    Records,
    map_blocks,
    estimate_shard_count,
)
from labellens.llm.frames import (
    deduplicate_by_id,
    aggregate_for_skew_join,
    deduplicate_texts_by_id,
)
from labellens.llm.hashing import combine_hashes
from labellens.llm.summaries import BloomFilter, find_hot_keys
from labellens.llm.words import WORD_PATTERN, spaced_words, windows
from labellens.operators.relational import apply_bloom_filter
from labellens.runtime import checkpointed
from labellens.sources.workspace import workspace

# Sentinels: the fingerprint of edges already known to repeat, and the traversal hash of a junction.
_REPEATED = 0
_JUNCTION = 0


def _find_repeated_runs(
    docs: DataFrame, k: int, window: int, num_shards: int
) -> DataFrame:
    """Find each document's ranges of at least ``window`` words in which every edge repeats."""

    def extract_edges(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = spaced_words(batch["text"])
        edges, rows, starts = windows(words.hashes, words.offsets, k)
        return edges, rows, starts - words.offsets[rows]

    hot_keys = find_hot_keys(
        docs, lambda batch: extract_edges(batch)[0], num_shards
    ).index
    by_edge = Exchange(num_shards, edge="int", doc_id="long", position="int")
    by_doc = Exchange(num_shards, doc_id="long", position="int")

    def emit_edges(batch: pa.RecordBatch) -> Batches:
        edges, rows, positions = extract_edges(batch)
        ids = batch["doc_id"].to_numpy()[rows]
        is_hot = hot_keys.get_indexer(edges) >= 0
        shard_keys = np.where(is_hot, ids, edges)
        edges = np.where(is_hot, _REPEATED, edges)
        yield by_edge.pack(shard_keys, edge=edges, doc_id=ids, position=positions)

    def filter_repeated_edges(records: Records) -> Batches:
        _, group_ids = factorize_sorted(records.edge)
        is_repeated = (np.bincount(group_ids)[group_ids] > 1) | (
            records.edge == _REPEATED
        )
        ids = records.doc_id[is_repeated]
        yield by_doc.pack(ids, doc_id=ids, position=records.position[is_repeated])

    def merge_adjacent_edges(records: Records) -> Batches:
        order = np.lexsort((records.position, records.doc_id))
        ids = records.doc_id[order]
        positions = records.position[order].astype(np.int64)
        run_starts = find_run_starts(ids, positions - np.arange(len(ids)))
        lengths = np.diff(run_starts, append=len(ids)) + k - 1
        run_starts = run_starts[lengths >= window]
        lengths = lengths[lengths >= window]
        offsets = np.append(find_run_starts(ids[run_starts]), len(run_starts))
        yield record_batch(
            doc_id=ids[run_starts[offsets[:-1]]],
            starts=list_array(offsets, positions[run_starts]),
            lengths=list_array(offsets, lengths),
        )

    repeated_edges = by_edge.reduce(
        map_blocks(docs, emit_edges, by_edge.schema),
        filter_repeated_edges,
        by_doc.schema,
    )
    schema = "doc_id long, starts array<long>, lengths array<long>"
    return by_doc.reduce(repeated_edges, merge_adjacent_edges, schema)


def _extract_run_texts(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Extract the text of each run, along with its document id and start position."""

    def slice_runs(batch: pa.RecordBatch) -> Batches:
        words = spaced_words(batch["text"])
        rows = sizes_to_group_ids(batch["starts"].value_lengths().to_numpy())
        starts = batch["starts"].flatten().to_numpy()
        first_idx = words.offsets[rows] + starts
        last_idx = first_idx + batch["lengths"].flatten().to_numpy() - 1
        texts = [
            words.units[a:b].tobytes()
            for a, b in zip(words.starts[first_idx], words.ends[last_idx])
        ]
        ids = batch["doc_id"].take(rows)
        yield record_batch(doc_id=ids, start=starts, text=pa.array(texts, pa.string()))

    docs_with_runs = apply_bloom_filter(docs, runs, "doc_id").join(runs, "doc_id")
    return map_blocks(
        docs_with_runs, slice_runs, "doc_id long, start long, text string"
    )


def _merge_node_traversals(
    nodes: np.ndarray, traversals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct node with its traversal hash, or ``_JUNCTION`` if its hashes differ."""
    unique_idx, group_ids = factorize_sorted(nodes)
    merged = traversals[unique_idx]
    merged[group_ids[traversals != merged[group_ids]]] = _JUNCTION
    return nodes[unique_idx], merged


def _find_junctions(run_texts: DataFrame, k: int, num_shards: int) -> DataFrame:
    """Find the nodes where paths end. Nodes are deduplicated per batch before the shuffle."""
    by_node = Exchange(num_shards, node="long", passage="long")

    def emit_nodes(batch: pa.RecordBatch) -> Batches:
        words = spaced_words(batch["text"])
        nodes, rows, starts = windows(words.hashes, words.offsets, k - 1)
        traversals = combine_hashes(
            words.hashes[starts - 1], words.hashes.take(starts + k - 1, mode="clip")
        )
        is_endpoint = (starts == words.offsets[rows]) | (
            starts + k - 1 == words.offsets[rows + 1]
        )
        nodes, traversals = _merge_node_traversals(
            nodes, np.where(is_endpoint, _JUNCTION, traversals)
        )
        yield by_node.pack(nodes, node=nodes, passage=traversals)

    def filter_junctions(records: Records) -> Batches:
        nodes, traversals = _merge_node_traversals(records.node, records.passage)
        yield record_batch(node=nodes[traversals == _JUNCTION])

    packed_nodes = map_blocks(run_texts.select("text"), emit_nodes, by_node.schema)
    return by_node.reduce(packed_nodes, filter_junctions, "node long")


def _with_split_points(run_texts: DataFrame, junctions: DataFrame, k: int) -> DataFrame:
    """Add a ``cuts`` column with each run's sorted junction positions, including both endpoints."""
    bloom_filter = BloomFilter.of(junctions, "node")

    def emit_junction_candidates(batch: pa.RecordBatch) -> Batches:
        words = spaced_words(batch["text"])
        nodes, rows, starts = windows(words.hashes, words.offsets, k - 1)
        is_candidate = bloom_filter.passes(nodes)
        rows = rows[is_candidate]
        yield record_batch(
            node=nodes[is_candidate],
            doc_id=batch["doc_id"].take(rows),
            start=batch["start"].take(rows),
            cut=starts[is_candidate] - words.offsets[rows],
        )

    candidates = map_blocks(
        run_texts,
        emit_junction_candidates,
        "node long, doc_id long, start long, cut long",
    )
    by_run = candidates.join(junctions, "node").groupBy("doc_id", "start")
    split_points = by_run.agg(sort_array(collect_list("cut")).alias("cuts"))
    return run_texts.join(split_points, ["doc_id", "start"])


def _build_candidate_spans(
    runs_with_splits: DataFrame, k: int, window: int
) -> DataFrame:
    """Build a span and digest for each long path occurrence and each window crossing a junction."""

    def compact_paths(batch: pa.RecordBatch) -> Batches:
        words = spaced_words(batch["text"])
        rows = sizes_to_group_ids(batch["cuts"].value_lengths().to_numpy())
        split_points = words.offsets[rows] + batch["cuts"].flatten().to_numpy()
        is_long = (rows[1:] == rows[:-1]) & (np.diff(split_points) + k - 1 >= window)
        min_starts = np.maximum(split_points - (window - k), words.offsets[rows])
        max_starts = np.minimum(split_points - 1, words.offsets[rows + 1] - window)
        crossing_starts = np.unique(
            concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))
        )
        starts = np.concatenate([split_points[:-1][is_long], crossing_starts])
        ends = np.concatenate(
            [split_points[1:][is_long] + k - 1, crossing_starts + window]
        )
        word_hashes = memoryview(words.hashes)
        bounds = zip(starts.tolist(), ends.tolist())
        digests = [
            xxhash.xxh3_128_digest(word_hashes[start:end]) for start, end in bounds
        ]
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        shift = batch["start"].to_numpy()[rows] - words.offsets[rows]
        yield record_batch(
            digest=pa.array(digests, pa.binary()),
            doc_id=batch["doc_id"].take(rows),
            start=starts + shift,
            end=ends + shift,
        )

    return map_blocks(
        runs_with_splits,
        compact_paths,
        "digest binary, doc_id long, start long, end long",
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the candidate spans whose digest also occurs at another position."""
    digest_counts = aggregate_for_skew_join(candidates, ["digest"], sources=count("*"))
    return candidates.join(digest_counts.filter("sources > 1"), "digest").select(
        "doc_id", "start", "end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.withColumn("apart", col("start") > prev_max_end)
    with_group_ids = with_gap_flags.withColumn(
        "number", count_if("apart").over(doc_window)
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return with_group_ids.groupBy("doc_id", "number").agg(*bounds).drop("number")


def find_repeated_spans(
    docs: DataFrame, window: int = 35, k: int | None = None
) -> DataFrame:
    """Return ``(doc_id, start, end)`` for the maximal word ranges covered by repeated windows.

    Words are split on ASCII whitespace, compared exactly and indexed from 0; ``end`` is exclusive.
    A window may repeat within its own document, and every occurrence is reported, including the
    first. Null, empty and short texts have no spans. Rows with a null id are ignored, and duplicate
    ids are deduplicated by keeping the greatest text.

    Args:
        window: the minimum length of a repeated span, in words.
        k: the number of words per edge, from 2 to ``window``; defaults to ``max(window - 4, 2)``.
            It affects performance but not the result.
    """
    k = k or max(window - 4, 2)
    if not 2 <= k <= window:
        raise ValueError("An edge needs at least two words, and no more than a window")
    docs = deduplicate_texts_by_id(docs)
    with workspace(docs.sparkSession) as work:
        runs = work.store(
            _find_repeated_runs(docs, k, window, estimate_shard_count(docs))
        )
        run_texts = work.store(_extract_run_texts(docs, runs))
        junctions = work.store(
            _find_junctions(run_texts, k, estimate_shard_count(run_texts))
        )
        candidates = work.store(
            _build_candidate_spans(
                _with_split_points(run_texts, junctions, k), k, window
            )
        )
        return checkpointed(work.store(_merge_spans(_verify_candidates(candidates))))


def remove_spans(
    docs: DataFrame, spans: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Return one row per document, with the spans from `find_repeated_spans` removed from its text.

    Remaining words keep their trailing whitespace. Texts without a span (including null texts) and
    all other columns are unchanged.

    Args:
        count_as: the name of a column to add or replace with the number of removed words.
    """
    docs = deduplicate_by_id(docs)
    retained_ranges = spans.groupBy("doc_id").agg(
        expr("sort_array(array_append(collect_list(end), 0L)) AS kept_starts"),
        expr("sort_array(collect_list(start)) AS kept_ends"),
        expr("sum(end - start) AS removed"),
    )
    # Use a Bloom filter so that only documents that may have a span are shuffled.
    keyed = docs.select("doc_id", struct("*").alias("doc"))
    candidate_docs = apply_bloom_filter(keyed, spans, "doc_id")
    unmatched_docs = apply_bloom_filter(keyed, spans, "doc_id", "left_anti")
    joined = candidate_docs.join(retained_ranges, "doc_id", "left").unionByName(
        unmatched_docs, allowMissingColumns=True
    )
    words = regexp_extract_all("doc.text", lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0)
    slices_sql = "zip_with(kept_starts, kept_ends, (a, b) -> slice(w, a + 1, coalesce(b, size(w)) - a))"
    # The one-element array binds the words to a lambda variable, so the text is split only once.
    retained_text = expr(
        f"transform(words, w -> array_join(flatten({slices_sql}), ''))[0]"
    )
    tokenized = joined.withColumn("words", when(col("removed") > 0, array(words)))
    columns = {name: col("doc")[name] for name in docs.columns}
    columns["text"] = coalesce(retained_text, "doc.text")
    if count_as:
        columns[count_as] = coalesce("removed", lit(0))
    return tokenized.select(*(column.alias(name) for name, column in columns.items()))
