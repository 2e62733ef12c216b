"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (Wang, Li and Feng, 2012).

With shingles globally sorted by ascending frequency, two sets that overlap in ``a`` shingles must
share at least ``m`` among the first ``size - a + m`` of each. The classic prefix filter uses
``m = 1``. Here each document extends its prefix as long as scanning the extra posting lists costs
less than the verifications it avoids. A pair is verified only if it has the number of matches
required by the shorter extension.

Texts are never shuffled. Shingles that occur in only one document are counted and then discarded,
and documents whose prefix contains only such shingles are pruned immediately. Identical sets are
deduplicated to a single representative.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from labellens.llm.arrays import (
    factorize_sorted,
    list_array,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    record_batch,
    find_run_starts,
)
from labellens.llm.components import connected_components, map_to_roots
from labellens.llm.exchange import (
    Batches,
    Exchange,
    Records,
    map_blocks,
    estimate_shard_count,
)
from labellens.llm.frames import aggregate_for_skew_join, deduplicate_texts_by_id
from labellens.llm.hashing import combine_hashes, hash_windows
from labellens.llm.summaries import find_hot_keys
from labellens.llm.words import spaced_words
from labellens.runtime import checkpointed
from labellens.sources.workspace import Workspace, workspace

# Documents that probe the same posting list are salted into buckets of about this size.
PROBES_PER_TASK = 1000


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard similarity join.

    Attributes:
        width: the number of words per shingle.
        threshold: the minimum Jaccard similarity, applied as an exact fraction.
        max_matches: the maximum number of prefix matches that a document may require. It affects
            performance only, never results.
    """

    width: int = 5
    threshold: float = 0.8
    max_matches: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.max_matches) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and width and matches be positive"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point rounding error."""
        return Fraction(self.threshold).limit_denominator(10**6)


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and the row index of each shingle."""
    words = spaced_words(texts, lower=True)
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], sizes)
    row_ids = sizes_to_group_ids(sizes)
    offsets = sizes_to_offsets(sizes)
    shingles = hash_windows(np.append(words.hashes, np.zeros(width, np.int64)), width)[
        starts
    ]
    for row, n_words in enumerate(words.counts.tolist()):
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        if 0 < n_words < width:
            text_hash = hash_windows(
                words.hashes[words.offsets[row] :][:n_words], n_words
            )
            row_shingles[:] = combine_hashes(text_hash, np.array([n_words]))
        row_shingles.sort()
    distinct_indices = find_run_starts(shingles, row_ids)
    return shingles[distinct_indices], row_ids[distinct_indices]


def choose_prefix_match_count(
    posting_counts: np.ndarray, settings: JaccardSettings
) -> int:
    """Return the prefix match count with the lowest join cost, preferring the largest on ties.

    Args:
        posting_counts: for each of the document's shingles, rarest first, the number of other
            documents that contain it.

    Costs assume candidates of the same size as the document. The scan cost is the total length of
    the prefix's posting lists. At most that total divided by ``m`` candidates can have ``m``
    matches, and verifying each one costs the size of the set.
    """
    size, (numerator, denominator) = (
        len(posting_counts),
        settings.ratio.as_integer_ratio(),
    )
    max_unmatched = size * (denominator - numerator) // (denominator + numerator)
    scan_costs = np.cumsum(posting_counts[: max_unmatched + settings.max_matches])[
        max_unmatched:
    ]
    scan_costs = scan_costs[: -(-size * numerator // denominator)]
    total_costs = scan_costs * (1 + size / np.arange(1, len(scan_costs) + 1))
    return len(total_costs) - int(np.argmin(total_costs[::-1]))


def _build_ordered_sets(docs_df: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each document's ``size``, ``matches`` and, unless pruned, sorted ``shared`` shingles."""
    n_shards, (numerator, denominator) = (
        estimate_shard_count(docs_df),
        settings.ratio.as_integer_ratio(),
    )
    hot_keys = find_hot_keys(
        docs_df,
        lambda block: _build_shingle_sets(block["text"], settings.width)[0],
        n_shards,
    )
    fields = {"shingle": "long", "holder": "long", "doc_id": "long", "size": "long"}
    shingle_exchange = Exchange(n_shards, **fields)
    doc_exchange = Exchange(n_shards, frequency="long", **fields)

    def partition_shingles(block: pa.RecordBatch) -> Batches:
        doc_ids = block["doc_id"].to_numpy()
        shingles, row_ids = _build_shingle_sets(block["text"], settings.width)
        partition_keys = np.where(
            hot_keys.index.get_indexer(shingles) >= 0, doc_ids[row_ids], shingles
        )
        yield shingle_exchange.pack(
            partition_keys, shingle=shingles, holder=doc_ids[row_ids]
        )
        yield shingle_exchange.pack(
            doc_ids, doc_id=doc_ids, size=np.bincount(row_ids, minlength=len(doc_ids))
        )

    def count_doc_frequencies(records: Records) -> Batches:
        distinct_indices, group_ids = factorize_sorted(records.shingle)
        hot_frequencies = hot_keys.reindex(
            records.shingle[distinct_indices], fill_value=0
        ).to_numpy()
        frequencies = np.where(
            hot_frequencies > 0, hot_frequencies, np.bincount(group_ids)
        )[group_ids]
        shared_indices = np.flatnonzero(frequencies > 1)
        shingles = records.shingle[shared_indices]
        doc_ids = records.holder[shared_indices]
        yield doc_exchange.pack(
            doc_ids,
            shingle=shingles,
            holder=doc_ids,
            frequency=frequencies[shared_indices],
        )
        yield doc_exchange.pack(
            records.doc_id, doc_id=records.doc_id, size=records.size
        )

    def assemble_sets(records: Records) -> Batches:
        order = np.lexsort((records.shingle, records.frequency, records.holder))
        starts = np.searchsorted(records.holder, records.doc_id, "left", order)
        ends = np.searchsorted(records.holder, records.doc_id, "right", order)
        # A document can match another only if its fraction of shared shingles meets the threshold.
        n_shared = np.where(
            (ends - starts) * denominator >= records.size * numerator, ends - starts, 0
        )
        other_doc_counts = records.frequency[order] - 1
        required_matches = np.zeros(len(starts), np.int32)
        for row in np.flatnonzero(n_shared):
            unshared_padding = np.zeros(records.size[row] - n_shared[row], np.int64)
            posting_counts = np.append(
                unshared_padding, other_doc_counts[starts[row] : ends[row]]
            )
            required_matches[row] = choose_prefix_match_count(posting_counts, settings)
        shared_shingles = list_array(
            sizes_to_offsets(n_shared),
            records.shingle[order[concat_ranges(starts, n_shared)]],
        )
        yield record_batch(
            doc_id=records.doc_id,
            size=records.size,
            matches=required_matches,
            shared=shared_shingles,
        )

    frequencies_df = shingle_exchange.reduce(
        map_blocks(docs_df, partition_shingles, shingle_exchange.schema),
        count_doc_frequencies,
        doc_exchange.schema,
    )
    schema = "doc_id long, size long, matches int, shared array<long>"
    return doc_exchange.reduce(frequencies_df, assemble_sets, schema)


def _find_duplicate_sets(sets_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, root)``, mapping each duplicate to the lowest id with the same shingles."""
    fully_shared_df = sets_df.filter("size > 0 AND size = array_size(shared)")
    digests_df = fully_shared_df.selectExpr(
        "doc_id", "xxhash64(shared) AS high", "xxhash64(size, shared) AS low"
    )
    roots_df = aggregate_for_skew_join(
        digests_df, ["high", "low"], root=F.min("doc_id")
    )
    return (
        digests_df.join(roots_df, ["high", "low"])
        .filter("doc_id > root")
        .select("doc_id", "root")
    )


class _PrefixIndex:
    """An inverted index of distinct sets' prefixes, with filters on posting pairs ``(x, y)``."""

    def __init__(
        self, docs_df: DataFrame, settings: JaccardSettings, ws: Workspace
    ) -> None:
        numerator, denominator = settings.ratio.as_integer_ratio()
        self._overlap = f"(((x.size + y.size) * {numerator} + {numerator + denominator - 1}) DIV {numerator + denominator})"
        self._spare_of_smaller = (
            f"(y.size * {denominator - numerator} DIV {denominator + numerator})"
        )
        self.sets = ws.store(
            _build_ordered_sets(deduplicate_texts_by_id(docs_df), settings)
        )
        self.copies = ws.store(_find_duplicate_sets(self.sets))
        self._linkable = self.sets.filter("matches > 0")
        n_unique = "(size - array_size(shared))"
        prefix_length = (
            f"size * {denominator - numerator} DIV {denominator} + matches - {n_unique}"
        )
        prefixes_df = self._linkable.selectExpr(
            *("doc_id", "size", "matches", f"{n_unique} AS n_unique"),
            f"slice(shared, 1, int({prefix_length})) AS prefix",
        )
        distinct_df = prefixes_df.join(self.copies, "doc_id", "left_anti")
        exploded_df = distinct_df.selectExpr(
            "* EXCEPT (prefix)", "posexplode(prefix) AS (place, shingle)"
        )
        postings_df = ws.store(
            exploded_df.withColumn("place", expr("place + n_unique"))
        )
        self.postings = postings_df.withColumn("group", col("doc_id"))

    @staticmethod
    def _posting(name: str) -> Column:
        return struct("place", "doc_id", "size", "matches", "n_unique").alias(name)

    def _candidates(self, posting_pairs_df: DataFrame) -> DataFrame:
        """Return pairs that pass the prefix and positional filters, given a row per shared shingle.

        A match's ``lateness`` is its overlap deficit: the required overlap minus the smaller number
        of shingles remaining in either set. For a pair that meets the threshold, the i-th match
        (zero-based) has a deficit of at most i.
        """
        required_matches = "least(x.matches, y.matches)"
        overlap_deficit = f"{self._overlap} - least(x.size - x.place, y.size - y.place)"
        can_reach_overlap = (
            f"{self._overlap} <= least(x.size - x.n_unique, y.size - y.n_unique)"
        )
        prefix_matches_df = posting_pairs_df.filter(
            f"{can_reach_overlap} AND {overlap_deficit} < {required_matches}"
        ).selectExpr(
            *("x.doc_id AS a", "y.doc_id AS b", f"{self._overlap} AS overlap"),
            *(f"{required_matches} AS needed", f"{overlap_deficit} AS lateness"),
        )
        aggregations = count("*").alias("found"), F.min("lateness").alias("first")
        pair_stats_df = prefix_matches_df.groupBy("a", "b", "overlap", "needed").agg(
            *aggregations
        )
        return pair_stats_df.filter("found >= needed AND first <= 0").select(
            "a", "b", "overlap", "found"
        )

    def _verify(self, candidates_df: DataFrame) -> DataFrame:
        """Return ``(a, b, jaccard)`` for candidate pairs that meet the similarity threshold."""
        for side in "ab":
            sets_df = self._linkable.selectExpr(
                f"doc_id AS {side}", f"struct(size, shared) AS set_{side}"
            )
            candidates_df = candidates_df.join(sets_df, side)
        intersection_size = "array_size(array_intersect(set_a.shared, set_b.shared))"
        jaccard = f"{intersection_size} / (set_a.size + set_b.size - {intersection_size}) AS jaccard"
        return candidates_df.filter(f"{intersection_size} >= overlap").selectExpr(
            "a", "b", jaccard
        )

    def links_to_pivots(self) -> DataFrame:
        """Find a subset of similar pairs in linear time, using each document's best-matching pivot.

        A posting list's pivot is the document with the fewest rarer shingles, which is often the
        original that the others were copied from.
        """
        pivots_df = aggregate_for_skew_join(
            self.postings, ["shingle"], y=F.min(self._posting("y"))
        )
        posting_pairs_df = self.postings.select("shingle", self._posting("x")).join(
            pivots_df, "shingle"
        )
        candidates_df = self._candidates(
            posting_pairs_df.filter("x.doc_id != y.doc_id")
        )
        best_pivots_df = candidates_df.groupBy("a").agg(
            F.max(struct("found", "b", "overlap")).alias("pivot")
        )
        return self._verify(best_pivots_df.select("a", "pivot.*"))

    def links_between(self, postings_df: DataFrame) -> DataFrame:
        """Return all similar pairs across different groups, given postings with a ``group`` column.

        The larger set of a pair is the probe side, and the smaller is indexed with a shorter
        prefix. Members of a posting list's largest group probe a separate bucket (``lane``) that
        holds only the other groups, so they are never joined with each other.
        """
        postings_df = postings_df.select("shingle", "group", self._posting("y"))
        is_indexed = f"y.place < {self._spare_of_smaller} + y.matches"
        group_stats_df = postings_df.groupBy("shingle", "group").agg(
            count("*").alias("members"),
            expr(f"min(if({is_indexed}, y.size, NULL)) AS size"),
        )
        shingle_stats_df = aggregate_for_skew_join(
            group_stats_df,
            ["shingle"],
            largest=expr("max(struct(members, group)).group"),
            inner_tasks=expr(f"ceil(max(members) / {PROBES_PER_TASK})"),
            outer_tasks=expr(
                f"ceil((sum(members) - max(members)) / {PROBES_PER_TASK})"
            ),
            smallest=expr("named_struct('size', min(size))"),
        )
        enriched_df = postings_df.join(
            shingle_stats_df.filter("outer_tasks > 0"), "shingle"
        )
        n_salt_buckets = "if(lane, inner_tasks, outer_tasks)"
        # Skip probes that fail the positional filter even against the posting list's smallest set.
        probes_df = (
            enriched_df.withColumnsRenamed({"y": "x", "smallest": "y"})
            .filter(
                f"{self._overlap} <= x.size - greatest(x.n_unique, x.place - x.matches + 1)"
            )
            .withColumn("lane", expr("group = largest"))
            .selectExpr(
                "shingle",
                "lane",
                f"pmod(xxhash64(x.doc_id), {n_salt_buckets}) AS task",
                "group AS own",
                "x",
            )
        )
        indexed_df = (
            enriched_df.filter(is_indexed)
            .withColumn(
                "lane",
                expr("explode(if(group = largest, array(false), array(false, true)))"),
            )
            .selectExpr(
                "shingle",
                "lane",
                f"explode(sequence(0, {n_salt_buckets} - 1)) AS task",
                "group",
                "y",
            )
        )
        posting_pairs_df = probes_df.join(indexed_df, ["shingle", "lane", "task"])
        cross_group_df = posting_pairs_df.filter(
            "own != group AND (y.size, y.doc_id) < (x.size, x.doc_id)"
        )
        return self._verify(self._candidates(cross_group_df))


def find_similar_groups(
    docs_df: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's lowest id).

    Texts are split on ASCII whitespace, with A to Z lower-cased. A text with fewer words than the
    shingle width forms one shingle. Null or blank texts have no shingles and never match. The
    threshold is inclusive. Rows with a null id are dropped, duplicate ids keep the maximum text
    value, and other columns are ignored.

    A first pass clusters most near-duplicates by matching them to pivots. A second pass finds all
    edges between those clusters, so components are exact without enumerating pairs within them.
    """
    with workspace(docs_df.sparkSession) as ws:
        index = _PrefixIndex(docs_df, settings, ws)
        pivot_roots_df = connected_components(
            index.links_to_pivots().select("a", "b"), ws
        )
        postings_df = ws.store(map_to_roots(index.postings, "group", pivot_roots_df))
        cross_group_df = index.links_between(postings_df).select("a", "b")
        cross_group_df = connected_components(
            map_to_roots(
                map_to_roots(cross_group_df, "a", pivot_roots_df), "b", pivot_roots_df
            ),
            ws,
        )
        result_df = index.sets.selectExpr(
            "doc_id", "size AS n_shingles", "doc_id AS component_id"
        )
        for roots_df in (index.copies, pivot_roots_df, cross_group_df):
            result_df = map_to_roots(result_df, "component_id", roots_df)
        return checkpointed(result_df)


def find_similar_pairs(
    docs_df: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    Matching follows `find_similar_groups`. Prefer that function when only groups are needed, since
    n near-duplicates produce up to n * (n - 1) / 2 pairs.

    Returns:
        ``(a, b, jaccard)`` for representatives ``a < b``, and ``(doc_id, representative)``.
    """
    with workspace(docs_df.sparkSession) as ws:
        index = _PrefixIndex(docs_df, settings, ws)
        pairs_df = index.links_between(index.postings)
        members_df = index.sets.selectExpr("doc_id", "doc_id AS representative")
        return (
            checkpointed(
                pairs_df.selectExpr(
                    "least(a, b) AS a", "greatest(a, b) AS b", "jaccard"
                )
            ),
            checkpointed(map_to_roots(members_df, "representative", index.copies)),
        )
