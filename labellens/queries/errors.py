"""Queries for model error analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labellens.operators import agreement, error_texts, errors, metrics
from labellens.operators.predictions import get_corpus_texts, word_counts
from labellens.plans import evaluation
from labellens.queries.inputs import (
    SPEC,
    VALIDATION_SCORES,
    corpus,
    load_predictions,
    load_outcome_counts,
    load_text_corpus,
)
from labellens.runtime import make_unique_path
from labellens.sources.tables import read_table


def error_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the error analysis reports and return partial miss rates.

    A partial miss is a comment correctly flagged as toxic whose specific label is not predicted.
    """
    scores_df = read_table(spark, data_dir, VALIDATION_SCORES)
    output_dir = make_unique_path(spark, "error_analysis")
    return evaluation.run_error_analysis(
        scores_df, corpus(spark, data_dir), output_dir, SPEC
    )


def group_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model on clean, single-label and multi-label comments."""
    return metrics.group_performance(load_outcome_counts(spark, data_dir), SPEC)


def cooccurrence_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each model detects both, one or neither of two co-occurring labels."""
    return errors.cooccurrence_errors(load_outcome_counts(spark, data_dir), SPEC)


def label_set_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per model, true label set and predicted label set."""
    return errors.label_set_confusion(load_outcome_counts(spark, data_dir), SPEC)


def partial_miss_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most confident partial misses per model and specific label, with text."""
    examples = error_texts.partial_miss_examples(
        load_predictions(spark, data_dir), SPEC
    )
    return error_texts.with_example_texts([examples], corpus(spark, data_dir), SPEC)[0]


def representative_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most confident errors per model, label and error type, with text."""
    examples = error_texts.representative_errors(
        load_predictions(spark, data_dir), SPEC
    )
    return error_texts.with_example_texts([examples], corpus(spark, data_dir), SPEC)[0]


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all false positives and false negatives, sliced by label, and return them."""
    scores_df = read_table(spark, data_dir, VALIDATION_SCORES)
    output_dir = make_unique_path(spark, "error_slices")
    return evaluation.export_error_slices(
        scores_df, load_text_corpus(spark, data_dir), output_dir, SPEC
    )


def errors_by_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by word count bucket."""
    word_counts_df = word_counts(load_text_corpus(spark, data_dir), SPEC)
    return error_texts.errors_by_text_length(
        load_predictions(spark, data_dir), word_counts_df, SPEC
    )


def error_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unigrams and bigrams most associated with each label's false positives and negatives."""
    texts_df = get_corpus_texts(load_text_corpus(spark, data_dir), SPEC)
    return error_texts.find_error_terms(
        load_predictions(spark, data_dir), texts_df, SPEC
    )


def errors_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the errors each model fixes and introduces relative to the baseline."""
    return agreement.compare_errors_to_baseline(load_predictions(spark, data_dir), SPEC)


def shared_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments that most models misclassify on a label, to flag hard or mislabelled cases."""
    return agreement.find_shared_errors(load_predictions(spark, data_dir), SPEC)
