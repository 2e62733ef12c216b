"""Threshold probabilities into binary predictions and format them for reporting."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from labellens.functions.expressions import all_of, columns, literal, explode_records
from labellens.functions.labels import (
    count_labels,
    error_type,
    is_exact_match,
    is_predicted,
    is_true,
)
from labellens.functions.text import word_count
from labellens.operators.prepare import (
    select_comments,
    drop_incomplete_rows,
    with_clean_text,
)
from labellens.operators.relational import join_skewed, apply_bloom_filter
from labellens.runtime import checkpointed
from labellens.spec import DEFAULT_THRESHOLD, LabelSpec


def filter_valid_scores(scores: DataFrame, spec: LabelSpec) -> DataFrame:
    """Keep rows whose probabilities are all in [0, 1]. Null and NaN are invalid."""
    return scores.filter(
        all_of(f"{name} >= 0D AND {name} <= 1D" for name in spec.per_label("prob"))
    )


def add_predictions(
    scores: DataFrame,
    spec: LabelSpec,
    thresholds: float | Mapping[str, float] = DEFAULT_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Add binary ``pred_<label>`` columns using a global or per-label threshold.

    Probabilities are compared with ``>=``, or with ``>`` if ``strict`` is set.
    """
    if not isinstance(thresholds, Mapping):
        thresholds = dict.fromkeys(spec.labels, thresholds)
    comparison_op = ">" if strict else ">="
    prediction_exprs = {
        f"pred_{label}": f"int(prob_{label} {comparison_op} {literal(float(thresholds[label]))})"
        for label in spec.labels
    }
    return scores.drop(*prediction_exprs).select("*", *columns(**prediction_exprs))


def union_model_scores(
    scores_by_model: Mapping[str, DataFrame], name_col: str = "model"
) -> DataFrame:
    """Union the per-model DataFrames, adding each model's name in ``name_col``."""
    tagged_scores = [
        df.select(*columns(**{name_col: literal(name)}), "*")
        for name, df in scores_by_model.items()
    ]
    return reduce(DataFrame.unionByName, tagged_scores)


def comment_texts(examples: DataFrame) -> DataFrame:
    """Deduplicate to one cleaned text per id (the minimum by code point) to avoid join fan-out."""
    cleaned = with_clean_text(examples)
    return cleaned.groupBy("id").agg(*columns(comment_text="min(comment_text)"))


def get_corpus_texts(
    corpus: DataFrame, spec: LabelSpec, wanted: DataFrame | None = None
) -> DataFrame:
    """Return ``comment_texts`` for the complete rows of a corpus.

    Args:
        wanted: Rows with the ids to look up. A Bloom filter on these ids drops most other texts
            before they are cleaned or shuffled.
    """
    comments = select_comments(drop_incomplete_rows(corpus, spec), spec)
    return comment_texts(
        comments if wanted is None else apply_bloom_filter(comments, wanted, "id")
    )


def word_counts(corpus: DataFrame, spec: LabelSpec) -> DataFrame:
    """Count the ``words`` per id. Texts are compared only for ids with conflicting counts."""
    word_count_expr = word_count("comment_text")
    comments = with_clean_text(
        select_comments(drop_incomplete_rows(corpus, spec), spec)
    )
    min_max_cols = columns(fewest="min(words)", most="max(words)")
    counts_by_id = checkpointed(
        comments.select("id", *columns(words=word_count_expr))
        .groupBy("id")
        .agg(*min_max_cols)
    )
    conflicting_ids = counts_by_id.filter("fewest < most")
    resolved_counts = get_corpus_texts(corpus, spec, conflicting_ids).select(
        "id", *columns(words=word_count_expr)
    )
    return resolved_counts.join(conflicting_ids, "id", "left_semi").union(
        counts_by_id.filter("fewest = most").drop("most")
    )


def join_comment_texts(
    scores: DataFrame, corpus: DataFrame, spec: LabelSpec
) -> DataFrame:
    """Left-join ``comment_text`` from the corpus by id; unmatched ids get null."""
    return join_skewed(scores, get_corpus_texts(corpus, spec, scores), ["id"], "left")


def select_prediction_columns(predictions: DataFrame, spec: LabelSpec) -> DataFrame:
    """Select the identifiers and text, then ground truth, prediction and probability per label."""
    leading_cols = ("score_id", "model", "id", "output_id", "comment_text")
    available_cols = [name for name in leading_cols if name in predictions.columns]
    return predictions.select(*available_cols, *spec.per_label("true", "pred", "prob"))


def prediction_table(predictions: DataFrame, spec: LabelSpec) -> DataFrame:
    """Return ``select_prediction_columns`` with label counts and multi-label flags."""
    true_count = count_labels(is_true, spec.labels)
    predicted_count = count_labels(is_predicted, spec.labels)
    return select_prediction_columns(predictions, spec).select(
        "*",
        *columns(
            num_true_labels=true_count,
            num_pred_labels=predicted_count,
            is_true_multilabel=f"{true_count} >= 2",
            is_pred_multilabel=f"{predicted_count} >= 2",
        ),
    )


def filter_misclassified(predictions: DataFrame, spec: LabelSpec) -> DataFrame:
    """Keep rows with at least one misclassified label."""
    # Evaluate the predicate in a generator: with a plain filter on all predictions, the optimiser
    # would infer a constraint for every subset of the labels.
    exact_match_col = explode_records([{"_is_right": is_exact_match(spec.labels)}])
    return (
        predictions.select("*", exact_match_col)
        .filter("NOT _is_right")
        .drop("_is_right")
    )


def explode_label_errors(predictions: DataFrame, spec: LabelSpec) -> DataFrame:
    """Explode the prediction table to one row per misclassified ``label``, with ``error_type``."""
    table = prediction_table(predictions, spec)
    key_col, *other_cols = table.columns
    errors = explode_records(
        {"label": literal(label), "error_type": error_type(label)}
        for label in spec.labels
    )
    return table.select(key_col, errors, *other_cols).filter("error_type IS NOT NULL")
