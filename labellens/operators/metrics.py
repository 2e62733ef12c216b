"""Multi-label classification metrics for binary predictions.

Every metric here depends only on the row count of each combination of true and predicted labels.
``count_outcomes`` computes those counts in one pass with map-side aggregation, and the reports read
them instead of the predictions. ``by`` lists the grouping columns and defaults to the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from labellens.functions import labels as cell
from labellens.functions.expressions import columns, literal, explode_records, total
from labellens.functions.labels import weighted_count, weighted_sum
from labellens.functions.numeric import (
    f1,
    precision_recall_f1,
    divide_or_null,
    divide_or_zero,
)
from labellens.operators.relational import aggregate_to_rows
from labellens.spec import LabelSpec

BY_MODEL = ("model",)

_CONFUSION_CONDITIONS = {
    "true_positive": cell.true_positive,
    "false_positive": cell.false_positive,
    "false_negative": cell.false_negative,
    "true_negative": cell.true_negative,
}
_TP_FP_FN = ("true_positive", "false_positive", "false_negative")

METRIC_AND_COUNT_COLUMNS = ("precision", "recall", "f1", *_TP_FP_FN)


def count_outcomes(
    predictions: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return the ``row_count`` of each combination of true and predicted labels.

    The result has at most 4^L rows per group for L labels. If the input already has a
    ``row_count`` column, it is used as the row weight.
    """
    count_expr = "sum(row_count)" if "row_count" in predictions.columns else "count(*)"
    return predictions.groupBy(*by, *spec.per_label("true", "pred")).agg(
        *columns(row_count=count_expr)
    )


def ensure_groups(
    outcomes: DataFrame, group_col: str, group_names: Sequence[str]
) -> DataFrame:
    """Append a zero-count row for each named group so that empty groups still appear in reports."""
    zero_row = dict.fromkeys(outcomes.columns, "0")
    placeholder_rows = explode_records(
        {**zero_row, group_col: literal(name)} for name in group_names
    )
    return outcomes.union(
        outcomes.sparkSession.range(1, numPartitions=1).select(placeholder_rows)
    )


def confusion_counts(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Count true and false positives and negatives per label."""
    row_exprs = [
        {
            "label": literal(label),
            **{
                name: weighted_count(condition(label))
                for name, condition in _CONFUSION_CONDITIONS.items()
            },
        }
        for label in spec.labels
    ]
    return aggregate_to_rows(outcomes, row_exprs, by)


def label_precision_recall_f1(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return ``confusion_counts`` with precision, recall, F1, ``support`` and ``comment_count``."""
    count_exprs = {
        "support": "true_positive + false_negative",
        "comment_count": total(_CONFUSION_CONDITIONS),
    }
    return confusion_counts(outcomes, spec, by).select(
        "*", *columns(**precision_recall_f1(), **count_exprs)
    )


def per_label_metrics(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute precision, recall, F1, confusion counts and error rates per label."""
    rate_cols = columns(
        false_positive_rate=divide_or_zero(
            "false_positive", "false_positive + true_negative"
        ),
        false_negative_rate=divide_or_zero("false_negative", "support"),
        positive_count_in_validation="support",
    )
    return label_precision_recall_f1(outcomes, spec, by).select(
        *by, "label", *precision_recall_f1(), *_CONFUSION_CONDITIONS, *rate_cols
    )


def _label_confusion_exprs(spec: LabelSpec) -> dict[str, str]:
    return {
        f"{name}_{label}": weighted_count(_CONFUSION_CONDITIONS[name](label))
        for label in spec.labels
        for name in _TP_FP_FN
    }


def _micro_metric_exprs(labels: Sequence[str]) -> dict[str, str]:
    """Build micro precision, recall, F1 and support from the ``_label_confusion_exprs`` columns."""
    tp, fp, fn = (total(f"{name}_{label}" for label in labels) for name in _TP_FP_FN)
    return {**precision_recall_f1(tp, fp, fn), "support": total([tp, fn])}


def _average_metric_exprs(spec: LabelSpec) -> dict[str, dict[str, str]]:
    """Build expressions for the micro, macro and support-weighted averages."""
    micro = _micro_metric_exprs(spec.labels)
    per_label = [_micro_metric_exprs([label]) for label in spec.labels]
    macro = {
        name: f"{total(metrics[name] for metrics in per_label)} / {len(per_label)}"
        for name in precision_recall_f1()
    }
    weighted = {
        name: divide_or_zero(
            total(f"{metrics[name]} * {metrics['support']}" for metrics in per_label),
            micro["support"],
        )
        for name in precision_recall_f1()
    }
    return {
        "micro": micro,
        "macro": {**micro, **macro},
        "weighted": {**micro, **weighted},
    }


def _weighted_mean(expr: str) -> str:
    return divide_or_null(weighted_sum(expr), weighted_count())


def overall_metrics(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute F1 averages, Hamming loss, exact match and mean predicted label count per group."""
    error_count = cell.count_labels(
        lambda label: f"NOT {cell.is_right(label)}", spec.labels
    )
    sample_metrics = {
        "hamming_loss": divide_or_null(
            weighted_sum(error_count), weighted_sum(str(len(spec.labels)))
        ),
        "exact_match_accuracy": _weighted_mean(
            f"int({cell.is_exact_match(spec.labels)})"
        ),
        "average_predicted_labels": _weighted_mean(
            cell.count_labels(cell.is_predicted, spec.labels)
        ),
    }
    f1_averages = {
        f"{average}_f1": metrics["f1"]
        for average, metrics in _average_metric_exprs(spec).items()
    }
    agg_cols = columns(
        comment_count=weighted_count(), **sample_metrics, **_label_confusion_exprs(spec)
    )
    aggregated = outcomes.groupBy(*by).agg(*agg_cols)
    return aggregated.select(
        *by, "comment_count", *columns(**f1_averages), *sample_metrics
    )


def classification_report(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute precision, recall, F1 and support per label, followed by their averages.

    The averages are micro, macro, weighted and samples. The samples average scores each row
    separately, so a row with no true or predicted labels scores 0.
    """
    sample_metrics = precision_recall_f1(
        *cell.row_confusion(spec.labels), prefix="samples_"
    )
    agg_cols = columns(
        **_label_confusion_exprs(spec),
        **{name: _weighted_mean(expr) for name, expr in sample_metrics.items()},
    )
    averages = _average_metric_exprs(spec)
    averages["samples"] = {
        **averages["micro"],
        **dict(zip(precision_recall_f1(), sample_metrics)),
    }
    row_exprs = {
        **{label: _micro_metric_exprs([label]) for label in spec.labels},
        **{f"{average} avg": metrics for average, metrics in averages.items()},
    }
    report = explode_records(
        {"label": literal(name), **metrics} for name, metrics in row_exprs.items()
    )
    return outcomes.groupBy(*by).agg(*agg_cols).select(*by, report)


def micro_averaged_metrics(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str]
) -> DataFrame:
    """Compute micro averages, exact-match accuracy and false-negative comment rate per group."""
    row_confusion = dict(zip(_TP_FP_FN, cell.row_confusion(spec.labels)))
    agg_cols = columns(
        comment_count=weighted_count(),
        exact_match_accuracy=_weighted_mean(f"int({cell.is_exact_match(spec.labels)})"),
        false_negative_comment_rate=_weighted_mean(
            f"int({row_confusion['false_negative']} > 0)"
        ),
        **{name: weighted_sum(count) for name, count in row_confusion.items()},
    )
    return (
        outcomes.groupBy(*by)
        .agg(*agg_cols)
        .select("*", *columns(**precision_recall_f1(prefix="micro_")))
    )


def _metrics_by_label_cardinality(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str]
) -> DataFrame:
    group_expr = cell.cardinality_group(cell.count_labels(cell.is_true, spec.labels))
    micro_metrics = micro_averaged_metrics(
        outcomes.select("*", *columns(group=group_expr)), spec, [*by, "group"]
    )
    has_positives = "true_positive + false_negative > 0"
    return micro_metrics.select(
        *by,
        "group",
        "comment_count",
        "exact_match_accuracy",
        *columns(
            micro_recall=f"if({has_positives}, micro_recall, NULL)",
            micro_f1=f"if({has_positives}, {f1()}, NULL)",
        ),
        "false_negative_comment_rate",
    )


def group_performance(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute metrics for clean, single-label and multi-label comments.

    Recall and F1 are null for clean comments, which have no positive labels.
    """
    group_metrics = _metrics_by_label_cardinality(outcomes, spec, by)
    return group_metrics.withColumn(
        "group", *columns(group="concat(`group`, '_comments')")
    )


def labelled_group_performance(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute metrics for ``single_label`` and ``multi_label`` comments only."""
    labelled = outcomes.filter(f"{cell.count_labels(cell.is_true, spec.labels)} > 0")
    return _metrics_by_label_cardinality(labelled, spec, by)


def unpivot_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot all non-key columns into ``(metric, value)`` rows."""
    metric_cols = [name for name in df.columns if name not in keys]
    return df.select(
        *keys,
        explode_records(
            {"metric": literal(name), "value": f"double(`{name}`)"}
            for name in metric_cols
        ),
    )
