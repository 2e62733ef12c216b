"""Interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998), estimated with joins.

    p(w | h) = (a(h w) - D(a(h w))) / a(h .) + backoff(h) * p(w | h without its first word)

``a`` is the adjusted count: occurrences at the highest order, and distinct preceding words at lower
orders. Each order has three discounts ``D``, for counts of 1, 2 and 3 or more, and ``backoff(h)``
is the discounted probability mass. Unigrams back off to a uniform distribution over the vocabulary
plus one unknown word.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, get, lit, struct

from labellens.llm.arrays import (
    factorize_sorted,
    sizes_to_group_ids,
    record_batch,
    find_run_starts,
    totals,
)
from labellens.llm.exchange import Batches, map_blocks
from labellens.llm.frames import aggregate_for_skew_join
from labellens.llm.summaries import BloomFilter
from labellens.llm.weights import NgramLookups, sum_weights
from labellens.llm.words import TEXT_START, Sentences, Words, hash_ngrams
from labellens.sources.workspace import Workspace, workspace

Tokeniser = Callable[[pa.Array], Words]

# Returns the scale factor for an n-gram's count in one model variant, given its suffix's factor.
CountScaler = Callable[[Column], Column]

_DEFAULT_VARIANTS: Mapping[str, CountScaler] = {
    "log_probability": lambda suffix_scale: lit(1.0)
}

# Used when the sample is too small to produce valid discount estimates.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def count_ngrams(sample_df: DataFrame, tokenise: Tokeniser, order: int) -> DataFrame:
    """Count n-grams of all lengths up to ``order`` in ``(label, text)`` rows.

    Returns one row per n-gram with its ``key`` and ``length``, the keys of its ``context`` (all
    words but the last) and ``suffix`` (all but the first), its occurrence count (``seen``), its
    document frequency (``texts``), and its document frequency in texts labelled 1 (``positives``).
    """

    def count_block_ngrams(block: pa.RecordBatch) -> Batches:
        sentences = Sentences.of(tokenise(block["text"]), order - 1)
        row_ids = sizes_to_group_ids(sentences.counts)
        labels = block["label"].to_numpy().astype(np.int64)
        contexts = suffixes = np.zeros(len(row_ids), np.int64)
        for length in range(1, order + 1):
            keys = sentences.grams(length)
            distinct_indices, group_ids = factorize_sorted(keys)
            encoded_pairs = np.sort(group_ids * len(labels) + row_ids)
            pair_group_ids, pair_row_ids = np.divmod(
                encoded_pairs[find_run_starts(encoded_pairs)], len(labels)
            )
            yield record_batch(
                key=keys[distinct_indices],
                length=np.full(len(distinct_indices), length),
                context=contexts[distinct_indices],
                suffix=suffixes[distinct_indices],
                seen=np.bincount(group_ids),
                texts=np.bincount(pair_group_ids),
                positives=totals(pair_group_ids, labels[pair_row_ids]),
            )
            if length < order:
                contexts = sentences.grams(length, back=1)
                suffixes = keys

    key_cols = ("key", "length", "context", "suffix")
    count_cols = ("seen", "texts", "positives")
    partial_counts_df = map_blocks(
        sample_df,
        count_block_ngrams,
        ", ".join(f"{name} long" for name in key_cols + count_cols),
    )
    return partial_counts_df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    n = dict(enumerate(counts_of_counts, 1))
    if not all(n.values()):
        return _FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _compute_adjusted_counts(
    ngrams_df: DataFrame, length: int, order: int
) -> DataFrame:
    """Return the n-grams of the given length with their Kneser-Ney adjusted ``count``."""
    level_df = ngrams_df.filter(col("length") == length)
    if length == order:
        return level_df.withColumn("count", col("seen"))
    left_extensions = ngrams_df.filter(col("length") == length + 1).groupBy(
        col("suffix").alias("key")
    )
    return level_df.join(left_extensions.count(), "key")


def _interpolate(
    level_df: DataFrame, lower: DataFrame | None, scalers: Mapping[str, CountScaler]
) -> DataFrame:
    """Compute the scale factor and the terms of ``own + backoff * lower`` per n-gram and variant."""
    count_exprs = [count_if(col("count") == count) for count in range(1, 5)]
    n_ngrams, *counts_of_counts = level_df.agg(F.count("*"), *count_exprs).first()
    discount = get(
        lit(list(discounts(counts_of_counts))), expr("int(least(count, 3)) - 1")
    )
    if lower is None:
        uniform = struct(lit(1.0).alias("tilt"), lit(1 / (n_ngrams + 1)).alias("p"))
        level_df = level_df.withColumns(dict.fromkeys(scalers, uniform))
    else:
        lower_order_exprs = [
            f"struct({n}.tilt, {n}.own + {n}.backoff * {n}.lower AS p) AS {n}"
            for n in scalers
        ]
        level_df = level_df.join(
            lower.selectExpr("key AS suffix", *lower_order_exprs), "suffix"
        )
    aggregations, variant_cols = {}, []
    for name, scaler in scalers.items():
        scale = scaler(col(name).tilt)
        total = col(f"total_{name}")
        aggregations |= {
            f"total_{name}": F.sum(scale * col("count")),
            f"freed_{name}": F.sum(scale * discount),
        }
        terms = struct(
            scale.alias("tilt"),
            (scale * (col("count") - discount) / total).alias("own"),
            (col(f"freed_{name}") / total).alias("backoff"),
            col(name).p.alias("lower"),
        )
        variant_cols.append(terms.alias(name))
    contexts_df = aggregate_for_skew_join(level_df, ["context"], **aggregations)
    # All unigrams share the empty context, so broadcast that single row.
    contexts_df = broadcast(contexts_df) if lower is None else contexts_df
    return level_df.join(contexts_df, "context").select(
        "key", "context", "seen", *variant_cols
    )


def _compute_ngram_weights(
    level_dfs: list[DataFrame], variants: list[str]
) -> DataFrame:
    """Compute each n-gram's additive contribution to a text's log probability.

    This is the log gain over backing off at its last word, plus the next word's log backoff weight.
    """
    gain_exprs = [
        f"log1p({n}.own / ({n}.backoff * {n}.lower)) AS {n}" for n in variants
    ]
    backoff_exprs = [expr(f"ln(min({n}.backoff)) AS {n}") for n in variants]
    weight_dfs = [
        level_df.selectExpr("key", "seen", *gain_exprs) for level_df in level_dfs
    ]
    weight_dfs += [
        level_df.groupBy("context").agg(F.sum("seen"), *backoff_exprs)
        for level_df in level_dfs[1:]
    ]
    grouped = reduce(DataFrame.union, weight_dfs).groupBy("key")
    return grouped.agg(
        F.max("seen").alias("seen"), *(F.sum(n).alias(n) for n in variants)
    )


@dataclass(frozen=True)
class NgramModel:
    """One or more variants of a model over the same n-grams.

    Attributes:
        weights: the lookup table that `sum_weights` joins, with one column per variant.
        unknown: each variant's log probability of an out-of-vocabulary word in an unseen context.
    """

    weights: DataFrame
    unknown: dict[str, float]
    tokenise: Tokeniser
    order: int

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` (words plus end token) and each variant's log probability."""
        oov_log_probs = self.unknown
        tokenise = self.tokenise
        order = self.order
        bloom_broadcast = docs_df.sparkSession.sparkContext.broadcast(
            BloomFilter.of(self.weights, "key").cells
        )

        def build_lookups(texts: pa.Array) -> NgramLookups:
            sentences = Sentences.of(tokenise(texts), order - 1)
            row_ids = sizes_to_group_ids(sentences.counts)
            start_tokens = np.full(len(texts), TEXT_START)
            lookups = [
                (hash_ngrams([start_tokens] * n), np.arange(len(texts)))
                for n in range(1, order)
            ]
            for length in range(1, order + 1):
                keys = sentences.grams(length)
                candidate_indices = BloomFilter(bloom_broadcast.value).passes(keys)
                lookups.append((keys[candidate_indices], row_ids[candidate_indices]))
            base_scores = {
                name: sentences.counts * log_prob
                for name, log_prob in oov_log_probs.items()
            }
            return NgramLookups(
                *map(np.concatenate, zip(*lookups)),
                base_scores | {"n_tokens": sentences.counts},
            )

        scores_df = sum_weights(
            docs_df, self.weights, build_lookups, ["n_tokens", *oov_log_probs]
        )
        return scores_df.withColumn("n_tokens", col("n_tokens").cast("long"))


def fit_kneser_ney(
    sample_df: DataFrame,
    tokenise: Tokeniser,
    order: int,
    ws: Workspace,
    variant_factory: Callable[
        [DataFrame], Mapping[str, CountScaler]
    ] = lambda ngrams_df: _DEFAULT_VARIANTS,
) -> NgramModel:
    """Fit a model on ``(label, text)`` rows and store its weights in the workspace ``ws``.

    Args:
        variant_factory: takes the output of `count_ngrams` and returns a count scaler for each
            variant name. The default is a single unscaled variant, ``log_probability``.
    """
    with workspace(sample_df.sparkSession) as temp_ws:
        ngrams_df = temp_ws.store(count_ngrams(sample_df, tokenise, order))
        scalers = variant_factory(ngrams_df)
        level_dfs = []
        for length in range(1, order + 1):
            level_df = _compute_adjusted_counts(ngrams_df, length, order)
            level_dfs.append(
                temp_ws.store(
                    _interpolate(
                        level_df, level_dfs[-1] if level_dfs else None, scalers
                    )
                )
            )
        unigram = level_dfs[0].first()
        oov_log_probs = {
            n: log(unigram[n].backoff * unigram[n].lower) if unigram else 0.0
            for n in scalers
        }
        return NgramModel(
            ws.store(_compute_ngram_weights(level_dfs, list(scalers))),
            oov_log_probs,
            tokenise,
            order,
        )
