"""SQL expressions over the ``true_<label>`` and ``pred_<label>`` columns of scored rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from labellens.functions.expressions import all_of, literal, total

Condition = Callable[[str], str]


def is_true(label: str) -> str:
    """Check whether the ground-truth label is positive."""
    return f"(true_{label} = 1)"


def is_predicted(label: str) -> str:
    """Check whether the predicted label is positive."""
    return f"(pred_{label} = 1)"


def is_right(label: str) -> str:
    """Check whether the prediction matches the ground truth."""
    return f"({is_true(label)} = {is_predicted(label)})"


def true_positive(label: str) -> str:
    """Check whether the ground truth and prediction are both positive."""
    return f"({is_true(label)} AND {is_predicted(label)})"


def false_positive(label: str) -> str:
    """Check whether the ground truth is negative but the prediction is positive."""
    return f"(NOT {is_true(label)} AND {is_predicted(label)})"


def false_negative(label: str) -> str:
    """Check whether the ground truth is positive but the prediction is negative."""
    return f"({is_true(label)} AND NOT {is_predicted(label)})"


def true_negative(label: str) -> str:
    """Check whether the ground truth and prediction are both negative."""
    return f"(NOT {is_true(label)} AND NOT {is_predicted(label)})"


def error_type(label: str) -> str:
    """Classify a prediction as ``'false_positive'`` or ``'false_negative'``, or null if correct."""
    return (
        f"CASE WHEN {false_positive(label)} THEN 'false_positive' "
        f"WHEN {false_negative(label)} THEN 'false_negative' END"
    )


def is_exact_match(labels: Sequence[str]) -> str:
    """Check whether every label is predicted correctly."""
    return all_of(map(is_right, labels))


def count_labels(condition: Condition, labels: Sequence[str]) -> str:
    """Count the labels in a row that satisfy the condition."""
    return total(f"int({condition(label)})" for label in labels)


def row_confusion(labels: Sequence[str]) -> list[str]:
    """Count a row's true positives, false positives and false negatives across labels."""
    return [
        count_labels(condition, labels)
        for condition in (true_positive, false_positive, false_negative)
    ]


def concat_matching_names(condition: Condition, names: Sequence[str]) -> str:
    """Join the matching names in order with commas, yielding an empty string if none match."""
    name_exprs = ", ".join(
        f"if({condition(name)}, {literal(name)}, NULL)" for name in names
    )
    return f"concat_ws(', ', {name_exprs})"


def cardinality_group(label_count: str) -> str:
    """Bucket a label count as ``'clean'`` (0), ``'single_label'`` (1) or ``'multi_label'`` (2+)."""
    return f"elt(least({label_count}, 2) + 1, 'clean', 'single_label', 'multi_label')"


def weighted_sum(value: str) -> str:
    """Build an aggregate that sums ``value``, weighted by ``row_count``."""
    return f"coalesce(sum(({value}) * row_count), 0)"


def weighted_count(condition: str = "true") -> str:
    """Build an aggregate that counts rows satisfying the condition, weighted by ``row_count``."""
    return f"coalesce(sum(if({condition}, row_count, 0)), 0)"
