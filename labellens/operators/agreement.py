"""Compare model predictions at the comment level."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labellens.functions.expressions import columns, literal
from labellens.functions.labels import false_negative, false_positive, is_right
from labellens.operators.relational import aggregate_to_rows, deduplicate_by_key
from labellens.spec import BASELINE, LabelSpec


def _get_latest_scores(predictions: DataFrame, **values: str) -> DataFrame:
    """Select ``values`` from the latest score per id and model, limiting hot ids to one row per model."""
    projected = predictions.select("id", "model", "score_id", *columns(**values))
    return deduplicate_by_key(projected, ["id", "model"], ["score_id"])


def compare_errors_to_baseline(
    predictions: DataFrame, spec: LabelSpec, baseline: str = BASELINE
) -> DataFrame:
    """Count the errors each model fixes or adds relative to the baseline, on comments both scored."""
    is_baseline = f"model = {literal(baseline)}"
    baseline_correct = {f"base_{label}": is_right(label) for label in spec.labels}
    model_correct = {f"own_{label}": is_right(label) for label in spec.labels}
    joined = _get_latest_scores(
        predictions.filter(f"NOT {is_baseline}"), **model_correct
    ).join(
        _get_latest_scores(predictions.filter(is_baseline), **baseline_correct).select(
            "id", *baseline_correct
        ),
        "id",
    )
    aggregations = [
        {
            "label": literal(label),
            "shared_count": "count(*)",
            "both_right_count": f"count_if({model_column} AND {baseline_column})",
            "both_wrong_count": f"count_if(NOT {model_column} AND NOT {baseline_column})",
            "repaired_count": f"count_if({model_column} AND NOT {baseline_column})",
            "broken_count": f"count_if(NOT {model_column} AND {baseline_column})",
        }
        for label, model_column, baseline_column in zip(
            spec.labels, model_correct, baseline_correct
        )
    ]
    return aggregate_to_rows(joined, aggregations, ["model"])


def find_shared_errors(predictions: DataFrame, spec: LabelSpec) -> DataFrame:
    """Return the (comment, label) pairs misclassified by a majority of two or more models.

    These are either hard examples or mislabelled ones.
    """
    score_columns = {name: name for name in spec.per_label("true", "pred", "prob")}
    aggregations = [
        {
            "label": literal(label),
            "model_count": "count(*)",
            "false_positive_count": f"count_if({false_positive(label)})",
            "false_negative_count": f"count_if({false_negative(label)})",
            "mean_probability": f"avg(prob_{label})",
        }
        for label in spec.labels
    ]
    is_majority_error = (
        "2 * (false_positive_count + false_negative_count) > model_count"
    )
    error_counts = aggregate_to_rows(
        _get_latest_scores(predictions, **score_columns), aggregations, ["id"]
    )
    return error_counts.filter(f"model_count >= 2 AND {is_majority_error}")
