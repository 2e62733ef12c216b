"""Label-level error reports, computed from the output of ``metrics.count_outcomes``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from labellens.functions.expressions import columns, literal, record
from labellens.functions.labels import (
    false_negative,
    is_predicted,
    is_true,
    concat_matching_names,
    true_positive,
    weighted_count,
)
from labellens.functions.numeric import divide_or_null
from labellens.operators.metrics import BY_MODEL
from labellens.operators.relational import aggregate_to_rows, with_label_pairs
from labellens.spec import LabelSpec


def is_partial_miss(label: str, spec: LabelSpec) -> str:
    """Return a SQL predicate: the parent label is a true positive and ``label`` a false negative."""
    return f"({true_positive(spec.parent)} AND {false_negative(label)})"


def partial_misses(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute how often each specific label is missed when its parent is correctly predicted.

    Counts the rows where both labels are true, the subset with the parent predicted, and the subset
    of those with the specific label missed. The rate is null if the parent is predicted in none.
    """
    row_exprs = []
    for label in spec.specific:
        detected_count = weighted_count(
            f"{true_positive(spec.parent)} AND {is_true(label)}"
        )
        missed_count = weighted_count(is_partial_miss(label, spec))
        fields = {
            "specific_label": literal(label),
            "is_rare_label": literal(label in spec.rare),
            "true_pair_count": weighted_count(
                f"{is_true(spec.parent)} AND {is_true(label)}"
            ),
            spec.caught_col: detected_count,
            "partial_miss_count": missed_count,
            "partial_miss_rate": divide_or_null(missed_count, detected_count),
        }
        row_exprs.append(fields)
    return aggregate_to_rows(outcomes, row_exprs, by)


def rare_partial_misses(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return the detection and miss statistics from ``partial_misses`` for rare labels only."""
    rare_misses = partial_misses(outcomes, spec, by).filter("is_rare_label")
    return rare_misses.drop("is_rare_label", "true_pair_count")


def cooccurrence_errors(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute how often both, at most one or neither label of each true pair is detected."""
    true_labels = []
    for index, label in enumerate(spec.labels):
        entry = record(
            {"place": str(index), "label": literal(label), "found": is_predicted(label)}
        )
        true_labels.append(f"if({is_true(label)}, {entry}, NULL)")
    pair_cols = columns(
        place=f"earlier.place * {len(spec.labels)} + later.place",
        label_a="earlier.label",
        label_b="later.label",
    )
    pair_count = weighted_count()
    both_detected_rate = divide_or_null(
        weighted_count("earlier.found AND later.found"), pair_count
    )
    both_missed_rate = divide_or_null(
        weighted_count("NOT earlier.found AND NOT later.found"), pair_count
    )
    metric_cols = columns(
        true_cooccurrence_count=pair_count,
        both_labels_detected_rate=both_detected_rate,
        at_least_one_label_missed_rate=f"1D - {both_detected_rate}",
        both_labels_missed_rate=both_missed_rate,
    )
    rank_window = Window.partitionBy(*by).orderBy(
        desc("true_cooccurrence_count"), "place"
    )
    return (
        with_label_pairs(outcomes, true_labels)
        .groupBy(*by, *pair_cols)
        .agg(*metric_cols)
        .withColumn("rank", row_number().over(rank_window))
        .drop("place")
    )


def label_set_exprs(spec: LabelSpec) -> dict[str, str]:
    """Return SQL expressions listing a row's true and predicted label names, in label order."""
    return {
        "true_labels": concat_matching_names(is_true, spec.labels),
        "predicted_labels": concat_matching_names(is_predicted, spec.labels),
    }


def label_set_confusion(
    outcomes: DataFrame, spec: LabelSpec, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Count comments per pair of true and predicted label sets, including exact matches."""
    confusion_counts = outcomes.groupBy(*by, *columns(**label_set_exprs(spec))).agg(
        *columns(comment_count=weighted_count())
    )
    true_set_total = F.sum("comment_count").over(Window.partitionBy(*by, "true_labels"))
    return confusion_counts.select(
        "*",
        (col("comment_count") / true_set_total).alias("share_of_true_set"),
        *columns(is_exact_match="true_labels = predicted_labels"),
    )
