"""Build tables that compare metrics across models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from labellens.functions.expressions import (
    columns,
    format_literals,
    literal,
    explode_records,
)
from labellens.operators import metrics
from labellens.operators.metrics import BY_MODEL
from labellens.operators.ranking import auc_averages
from labellens.spec import DEFAULT_THRESHOLD, MODEL_ORDER, LabelSpec

BASIC_METRICS = ("micro_f1", "macro_f1", "weighted_f1", "hamming_loss")
OVERALL_METRICS = (*BASIC_METRICS, "exact_match_accuracy", "macro_roc_auc")
PER_LABEL_METRICS = ("precision", "recall", "f1", "false_positive", "false_negative")


def rank_models(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    model_order: Sequence[str] = MODEL_ORDER,
) -> DataFrame:
    """Add ``model_rank`` to per-model rows: ``model_order`` first, then other models by name."""
    position = expr(
        f"nullif(array_position(array({format_literals(model_order)}), model), 0)"
    )
    window = Window.partitionBy(*partition_by).orderBy(
        position.asc_nulls_last(), "model"
    )
    rank = row_number().over(window)
    metric_columns = [
        name for name in df.columns if name not in (*partition_by, "model")
    ]
    return df.select(*partition_by, "model", rank.alias("model_rank"), *metric_columns)


def overall_with_auc(outcomes: DataFrame, auc: DataFrame, spec: LabelSpec) -> DataFrame:
    """Join each model's ``metrics.overall_metrics`` to its AUC averages."""
    return metrics.overall_metrics(outcomes, spec).join(
        auc_averages(auc), "model", "left"
    )


def compare_overall(outcomes: DataFrame, auc: DataFrame, spec: LabelSpec) -> DataFrame:
    """Return one ranked row of overall metrics per model."""
    overall = overall_with_auc(outcomes, auc, spec)
    return rank_models(
        overall.select("model", *OVERALL_METRICS, "average_predicted_labels")
    )


def compare_per_label(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return precision, recall, F1 and error counts per model and label."""
    return metrics.label_precision_recall_f1(outcomes, spec, by).select(
        *by, "label", *PER_LABEL_METRICS
    )


def rare_label_metrics(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return the ``compare_per_label`` metrics for the rare labels, with their support."""
    rare_metrics = metrics.label_precision_recall_f1(outcomes, spec, by).filter(
        col("label").isin(*spec.rare)
    )
    return rare_metrics.select(*by, "label", "support", *PER_LABEL_METRICS)


def basic_metrics(outcomes: DataFrame, spec: LabelSpec) -> DataFrame:
    """Return F1 averages and Hamming loss as ``(model, metric, value)`` rows."""
    overall = metrics.overall_metrics(outcomes, spec).select("model", *BASIC_METRICS)
    return metrics.unpivot_metrics(overall, BY_MODEL)


def extended_metrics(
    outcomes: DataFrame, pooled_auc: DataFrame, spec: LabelSpec
) -> DataFrame:
    """Return ``basic_metrics`` plus exact-match accuracy and the micro and macro AUC."""
    overall = overall_with_auc(outcomes, pooled_auc, spec).select(
        "model",
        *BASIC_METRICS,
        *columns(subset_accuracy_exact_match="exact_match_accuracy"),
        "micro_roc_auc",
        "macro_roc_auc",
    )
    return metrics.unpivot_metrics(overall, BY_MODEL)


def with_auc(
    per_label: DataFrame, auc: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Add ``roc_auc`` to a table with one row per model and label."""
    join_keys = [*by, "label"]
    return per_label.join(auc.select(*join_keys, "roc_auc"), join_keys, "left")


def run_summary(
    corpus_size: DataFrame, outcomes: DataFrame, spec: LabelSpec
) -> DataFrame:
    """Summarise an evaluation run as ``(section, model, label, metric, value)`` rows.

    Args:
        corpus_size: A single row whose ``n_rows`` is the number of complete corpus rows.
    """
    all_literal = literal("all")
    dataset_metrics = {
        "n_rows": "double(n_rows)",
        "default_threshold": literal(DEFAULT_THRESHOLD),
    }
    dataset = corpus_size.select(
        *columns(section="'dataset'", model=all_literal, label=all_literal),
        explode_records(
            {"metric": literal(name), "value": value}
            for name, value in dataset_metrics.items()
        ),
    )
    overall = basic_metrics(outcomes, spec).select(
        "*", *columns(section="'overall'", label=all_literal)
    )
    label_metrics = metrics.per_label_metrics(outcomes, spec)
    per_label = metrics.unpivot_metrics(label_metrics, ["model", "label"]).select(
        "*", *columns(section="'per_label'")
    )
    return dataset.unionByName(overall).unionByName(per_label)
