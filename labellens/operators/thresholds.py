"""Select and apply the decision threshold that maximises F1 for each label.

The search avoids building full precision-recall curves. For each bin, a score histogram gives the
F1 at its lowest score and an upper bound on F1 for any threshold inside it. Only the few bins whose
upper bound reaches the best known F1 are then evaluated score by score, so the result is exact
while very few rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from labellens.functions.expressions import columns, literal, explode_records
from labellens.functions.labels import is_true
from labellens.functions.numeric import f1, precision_recall_f1, divide_or_null
from labellens.operators import score_counts
from labellens.operators.metrics import BY_MODEL
from labellens.operators.relational import aggregate_to_rows, broadcast_join_if_small
from labellens.runtime import checkpointed
from labellens.spec import DEFAULT_THRESHOLD, LabelSpec

# Thresholds are clipped to this range so that no label is always or never predicted.
LOWEST_THRESHOLD, HIGHEST_THRESHOLD = 0.01, 0.99

DEFAULT, TUNED = "default", "tuned"

# Bins with more rows than this are ranked in several bands instead of one window partition.
_MAX_WINDOW_ROWS = 100_000

_THRESHOLD_CUTOFFS = (LOWEST_THRESHOLD, DEFAULT_THRESHOLD, HIGHEST_THRESHOLD)
_LOW = literal(LOWEST_THRESHOLD)
_HIGH = literal(HIGHEST_THRESHOLD)


def _f1_expr(tp: str, fp: str) -> str:
    return f1(tp, fp, f"all_positives - ({tp})")


def _candidates(
    scored_df: DataFrame,
    spec: LabelSpec,
    by: Sequence[str],
    score_filter: str,
    tolerance_expr: str,
) -> DataFrame:
    """Return candidate thresholds (``score``), including an optimum, with exact ``tp`` and ``fp``.

    The lowest score at or above each of ``_THRESHOLD_CUTOFFS`` is included, so the counts at the
    cutoffs are exact.

    Args:
        score_filter: Predicate for the scores to search; may change only at ``_THRESHOLD_CUTOFFS``.
        tolerance_expr: SQL for the acceptable F1 loss from pruning a bin.
    """
    keys = [*by, "label_index"]
    label_scores_df = score_counts.explode_label_scores(scored_df, spec, by)
    binned_df = label_scores_df.select(
        "*", *columns(bin=score_counts.probability_bin_expr(_THRESHOLD_CUTOFFS))
    )
    bin_min_cols = columns(
        score="lowest",
        tp="positives_above + positives",
        fp="negatives_above + negatives",
    )
    best_f1_expr = score_counts.window_aggregate_expr(
        f"max(if({score_filter}, {_f1_expr('tp', 'fp')}, 0D))", keys
    )
    histogram_df = checkpointed(
        score_counts.with_cumulative_bin_counts(
            score_counts.score_histogram(binned_df, keys), keys
        )
        .select("*", *bin_min_cols)
        .select(
            "*",
            *columns(reached=best_f1_expr, ceiling=_f1_expr("tp", "negatives_above")),
        )
    )
    common_cols = [*keys, "all_positives", "all_negatives"]
    coarse_df = histogram_df.select(*common_cols, "score", "tp", "fp")
    is_mixed = "lowest < highest AND positives > 0 AND negatives > 0"
    candidate_bins_df = histogram_df.filter(
        f"{score_filter} AND {is_mixed} AND ceiling >= reached + {tolerance_expr}"
    )
    max_bin_size = candidate_bins_df.selectExpr("max(positives + negatives)").first()[0]
    if max_bin_size is None:
        return coarse_df
    offset_cols = columns(tp_before="positives_above", fp_before="negatives_above")
    candidate_bins_df = candidate_bins_df.select(*common_cols, "bin", *offset_cols)
    candidate_scores_df = broadcast_join_if_small(
        binned_df, candidate_bins_df, [*keys, "bin"]
    )
    edges = (
        score_counts.sample_band_edges(candidate_scores_df)
        if max_bin_size > _MAX_WINDOW_ROWS
        else []
    )
    refined_df = score_counts.cumulative_confusion_counts(
        candidate_scores_df, candidate_bins_df.columns, edges
    )
    count_cols = columns(tp="tp_before + tp", fp="fp_before + fp")
    return coarse_df.union(refined_df.select(*common_cols, "score", *count_cols))


def _counts_at_threshold_expr(threshold: str) -> str:
    """Return a SQL aggregate for the counts at a threshold, from the lowest score at or above."""
    counts = ", ".join(
        f"max(if(score >= {threshold}, {name}, 0)) AS {name}" for name in ("tp", "fp")
    )
    return f"struct({threshold} AS score, {counts})"


def _select_operating_points(
    candidates_df: DataFrame, spec: LabelSpec, by: Sequence[str], score_filter: str
) -> DataFrame:
    """Select the ``default`` and ``tuned`` (best F1, lowest score on ties, then clipped) points."""
    agg_cols = columns(
        all_positives="max(all_positives)",
        all_negatives="max(all_negatives)",
        best=f"max_by(struct(score, tp, fp), struct({score_filter}, {_f1_expr('tp', 'fp')}, -score))",
        low=_counts_at_threshold_expr(_LOW),
        high=_counts_at_threshold_expr(_HIGH),
        **{DEFAULT: _counts_at_threshold_expr(literal(DEFAULT_THRESHOLD))},
    )
    clipped_expr = f"if(best.score < {_LOW}, low, if(best.score > {_HIGH}, high, best))"
    points_df = candidates_df.groupBy(*by, "label_index").agg(*agg_cols)
    return points_df.select(
        "*", *columns(label=score_counts.label_name_expr(spec), **{TUNED: clipped_expr})
    )


def _point_metric_exprs(point_col: str) -> dict[str, str]:
    tp = f"`{point_col}`.tp"
    return precision_recall_f1(
        tp, f"`{point_col}`.fp", f"all_positives - {tp}", prefix=f"{point_col}_"
    )


def _selected_threshold_exprs() -> dict[str, str]:
    return {
        "row_count": "all_positives + all_negatives",
        "positive_count": "all_positives",
        "selected_threshold": f"{TUNED}.score",
    }


def threshold_report(
    scored_df: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Report each label's exact best threshold, with precision, recall and F1 at it and at 0.5.

    Ties resolve to the lowest score, which is then clipped. A label with no positives therefore
    gets its lowest score, which flags nearly every row; use ``positive_count`` to spot such labels.
    """
    points_df = _select_operating_points(
        _candidates(scored_df, spec, by, "true", "0D"), spec, by, "true"
    )
    metric_cols = columns(
        **_selected_threshold_exprs(),
        **_point_metric_exprs(DEFAULT),
        **_point_metric_exprs(TUNED),
    )
    return points_df.select(*by, "label", *metric_cols)


def approx_best_thresholds(
    scored_df: DataFrame,
    spec: LabelSpec,
    by: Sequence[str] = BY_MODEL,
    tolerance: float = 0.005,
) -> DataFrame:
    """Find thresholds whose F1 is within ``tolerance + 1 / positive_count`` of the best in range.

    The histogram alone usually guarantees this bound, avoiding the second pass. ``f1`` is exact.
    """
    # Scores above the range are clipped to its upper bound, so they all act as the lowest of them.
    in_range = f"(score >= {_LOW} AND score < {_HIGH})"
    tolerance_expr = f"{literal(tolerance)} + {divide_or_null('1', 'all_positives')}"
    points_df = _select_operating_points(
        _candidates(scored_df, spec, by, in_range, tolerance_expr), spec, by, in_range
    )
    high_is_better = (
        f"{_f1_expr('high.tp', 'high.fp')} > {_f1_expr(f'{TUNED}.tp', f'{TUNED}.fp')}"
    )
    points_df = points_df.withColumn(
        TUNED, *columns(point=f"if({high_is_better}, high, {TUNED})")
    )
    return points_df.select(
        *by,
        "label",
        *columns(
            **_selected_threshold_exprs(), f1=_point_metric_exprs(TUNED)["tuned_f1"]
        ),
    )


def with_thresholds(
    scored_df: DataFrame,
    report_df: DataFrame,
    spec: LabelSpec,
    by: Sequence[str] = BY_MODEL,
) -> DataFrame:
    """Add ``threshold_<label>`` from a threshold report, using 0.5 where ``is_tuned`` is false."""
    pivot_exprs = {
        f"selected_{label}": f"max(if(label = {literal(label)}, selected_threshold, NULL))"
        for label in spec.labels
    }
    thresholds_df = report_df.groupBy(*by).agg(
        *columns(tuned_labels="count(*)", **pivot_exprs)
    )
    threshold_exprs = {
        f"threshold_{label}": f"coalesce(selected_{label}, {literal(DEFAULT_THRESHOLD)})"
        for label in spec.labels
    }
    joined_df = broadcast_join_if_small(
        scored_df, checkpointed(thresholds_df), by, "left"
    )
    return joined_df.select(
        *scored_df.columns,
        *columns(is_tuned="tuned_labels IS NOT NULL", **threshold_exprs),
    )


def _prediction_exprs(spec: LabelSpec, variant: str) -> dict[str, str]:
    def threshold_expr(label: str) -> str:
        return f"threshold_{label}" if variant == TUNED else literal(DEFAULT_THRESHOLD)

    return {
        f"pred_{label}": f"int(prob_{label} >= {threshold_expr(label)})"
        for label in spec.labels
    }


def apply_thresholds(
    scored_df: DataFrame, report_df: DataFrame, spec: LabelSpec
) -> DataFrame:
    """Apply each model's tuned thresholds and count predictions that differ from the default."""
    tuned_exprs = _prediction_exprs(spec, TUNED)
    default_exprs = _prediction_exprs(spec, DEFAULT)
    num_changed_expr = " + ".join(
        f"int({tuned_exprs[name]} != {default_exprs[name]})" for name in tuned_exprs
    )
    joined_df = with_thresholds(scored_df.drop(*tuned_exprs), report_df, spec)
    return joined_df.select(
        "*", *columns(**tuned_exprs, num_changed_labels=num_changed_expr)
    )


def threshold_variants(
    scored_df: DataFrame, report_df: DataFrame, spec: LabelSpec
) -> DataFrame:
    """Explode each row into predictions for the default (0.5) and tuned threshold ``variant``."""
    exploded_variants = explode_records(
        {"variant": literal(name), **_prediction_exprs(spec, name)}
        for name in (DEFAULT, TUNED)
    )
    return with_thresholds(scored_df, report_df, spec).select(
        "model", *spec.per_label("true"), exploded_variants
    )


def with_applied_threshold(per_label_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Add the ``threshold`` applied for each model, variant and label."""
    join_keys = ["model", "variant", "label"]
    tuned_cols = columns(variant=literal(TUNED), threshold="selected_threshold")
    joined_df = per_label_df.join(
        report_df.select("model", "label", *tuned_cols), join_keys, "left"
    )
    metric_cols = [name for name in per_label_df.columns if name not in join_keys]
    return joined_df.select(*join_keys, "threshold", *metric_cols).fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )


def compare_thresholds(
    scored_df: DataFrame, variants: Mapping[str, Sequence[float]], spec: LabelSpec
) -> DataFrame:
    """Compute one model's per-label metrics for each named set of thresholds in a single pass."""
    row_exprs = []
    for variant, thresholds in variants.items():
        for label, threshold in zip(spec.labels, thresholds):
            actual = is_true(label)
            predicted = f"(prob_{label} >= {literal(threshold)})"
            exprs = {
                "variant": literal(variant),
                "label": literal(label),
                "threshold": literal(threshold),
                "true_positive": f"count_if({actual} AND {predicted})",
                "false_positive": f"count_if(NOT {actual} AND {predicted})",
                "false_negative": f"count_if({actual} AND NOT {predicted})",
                "true_negative": f"count_if(NOT {actual} AND NOT {predicted})",
            }
            row_exprs.append(exprs)
    return aggregate_to_rows(scored_df, row_exprs).select(
        "*", *columns(**precision_recall_f1())
    )
