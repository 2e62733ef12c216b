"""Ranking metrics: ROC AUC and precision-recall curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from labellens.functions.expressions import columns, literal, quote_columns
from labellens.functions.numeric import precision_recall_f1, divide_or_null
from labellens.operators import score_counts
from labellens.operators.metrics import BY_MODEL
from labellens.operators.relational import broadcast_join_if_small
from labellens.operators.score_counts import (
    CLASS_SUMS,
    MICRO_LABEL,
    counts_above_exprs,
    label_name_expr,
)
from labellens.runtime import checkpointed
from labellens.spec import LabelSpec


def _auc_from_score_ranges(
    score_ranges: DataFrame,
    spec: LabelSpec,
    by: Sequence[str],
    order_col: str,
    **extra_pair_counts: str,
) -> DataFrame:
    """Compute AUC from concordant pairs across score ranges plus ``pairs_won`` within each range.

    ``extra_pair_counts`` gives additional per-range counts to report as a fraction of all pairs.
    """
    keys = [*by, "label_index"]
    total_pairs = "double(sum(positives)) * sum(negatives)"
    pair_counts = {
        "roc_auc": "pairs_won + double(negatives) * positives_above",
        **extra_pair_counts,
    }
    metric_exprs = {
        "positive_count": "sum(positives)",
        "negative_count": "sum(negatives)",
        **{
            name: divide_or_null(f"sum({expr})", total_pairs)
            for name, expr in pair_counts.items()
        },
    }
    return (
        score_ranges.select("*", *columns(**counts_above_exprs(keys, order_col)))
        .groupBy(*keys)
        .agg(*columns(**metric_exprs))
        .select(*by, *columns(label=label_name_expr(spec)), *metric_exprs)
    )


def roc_auc(
    scores: DataFrame,
    spec: LabelSpec,
    by: Sequence[str] = BY_MODEL,
    score: str = "prob",
    pooled: bool = False,
) -> DataFrame:
    """Compute exact ROC AUC per label.

    AUC is the probability that a positive row scores higher than a negative row, with ties counted
    as half. It is null for a label with only one class.

    Args:
        score: The prefix of the columns to rank.
        pooled: Add a row labelled ``micro`` with the micro-averaged AUC across all labels.
    """
    keys = [*by, "label_index"]
    label_scores = score_counts.explode_label_scores(scores, spec, by, score)
    if pooled:
        label_scores = score_counts.add_micro_average_rows(label_scores, spec)
    edges = score_counts.singleton_band_edges(
        score_counts.sample_row_band_edges(scores, spec, score)
    )
    banded, band_keys = score_counts.with_bands(label_scores, keys, edges)
    # Single-score bands need no ranking, so large groups of ties are aggregated map-side.
    ties = banded.filter("band % 2 = 1").groupBy(*band_keys)
    ties = ties.agg(
        *columns(**CLASS_SUMS, pairs_won="sum(positives) / 2 * sum(negatives)")
    )
    window_prefix = f"sum(positives) OVER (PARTITION BY {quote_columns(band_keys)} ORDER BY score DESC RANGE"
    positives_above_expr = (
        f"{window_prefix} UNBOUNDED PRECEDING) - {window_prefix} CURRENT ROW) / 2"
    )
    ranked = (
        banded.filter("band % 2 = 0")
        .select("*", *columns(beaten_by=positives_above_expr))
        .groupBy(*band_keys)
        .agg(*columns(**CLASS_SUMS, pairs_won="sum(negatives * beaten_by)"))
    )
    return _auc_from_score_ranges(ranked.union(ties), spec, by, "band")


def approx_roc_auc(
    scores: DataFrame, spec: LabelSpec, tolerance: float = 0.005
) -> DataFrame:
    """Estimate each model's per-label and micro AUC to within ``tolerance + 1 / negative_count``.

    The estimate uses a score histogram. Only pairs in the same bin of multiple distinct scores are
    ambiguous, and treating them as ties bounds the error at half their fraction of all pairs.
    Models whose scores are too concentrated to meet the tolerance fall back to exact AUC.
    """
    keys = ["model", "label_index"]
    label_scores = score_counts.explode_label_scores(scores, spec, BY_MODEL)
    binned = label_scores.select("*", *columns(bin=score_counts.probability_bin_expr()))
    histogram = (
        score_counts.add_micro_average_rows(
            score_counts.score_histogram(binned, keys), spec
        )
        .groupBy(*keys, "bin")
        .agg(*columns(**CLASS_SUMS, is_mixed="min(lowest) < max(highest)"))
        .select("*", *columns(pairs_won="positives / 2 * negatives"))
    )
    estimates = checkpointed(
        _auc_from_score_ranges(
            histogram, spec, BY_MODEL, "bin", doubt="int(is_mixed) * pairs_won"
        )
    )
    max_error = f"{literal(tolerance)} + {divide_or_null('1', 'negative_count')}"
    fallback_models = (
        estimates.filter(f"doubt > {max_error}").select("model").distinct()
    )
    if fallback_models.isEmpty():
        return estimates.drop("doubt")
    exact_auc = roc_auc(
        broadcast_join_if_small(scores, fallback_models, BY_MODEL, "left_semi"),
        spec,
        pooled=True,
    )
    return (
        estimates.join(fallback_models, "model", "left_anti")
        .drop("doubt")
        .unionByName(exact_auc)
    )


def auc_averages(auc: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return micro AUC, if computed, and macro AUC, which is null if any label's AUC is null."""
    is_micro = f"label = {literal(MICRO_LABEL)}"
    all_defined = f"bool_and({is_micro} OR roc_auc IS NOT NULL)"
    averages = columns(
        micro_roc_auc=f"max(roc_auc) FILTER (WHERE {is_micro})",
        macro_roc_auc=f"if({all_defined}, avg(roc_auc) FILTER (WHERE NOT {is_micro}), NULL)",
    )
    return auc.groupBy(*by).agg(*averages)


def precision_recall_curve(
    scores: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute precision, recall and F1 using each distinct probability as an inclusive threshold."""
    label_scores = score_counts.explode_label_scores(scores, spec, by)
    edges = score_counts.sample_row_band_edges(scores, spec)
    counts = score_counts.cumulative_confusion_counts(
        label_scores, [*by, "label_index"], edges
    )
    metric_exprs = precision_recall_f1("tp", "fp", "fn")
    return counts.select(
        *by, *columns(label=label_name_expr(spec), threshold="score", **metric_exprs)
    )
