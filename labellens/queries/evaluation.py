"""Queries that evaluate stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labellens.operators import alignment, comparison, errors, metrics, ranking
from labellens.operators.predictions import union_model_scores
from labellens.operators.prepare import to_examples, validate_corpus
from labellens.plans import evaluation
from labellens.queries.inputs import (
    NEURAL_OUTPUTS,
    SPEC,
    VALIDATION_SCORES,
    corpus,
    load_outcome_counts,
    scores,
    load_text_corpus,
)
from labellens.runtime import make_unique_path
from labellens.sources.tables import read_table


def per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and error rates per model and label."""
    return metrics.per_label_metrics(load_outcome_counts(spark, data_dir), SPEC)


def per_label_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC per model and label."""
    return ranking.roc_auc(scores(spark, data_dir), SPEC)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-label and micro-averaged ROC AUC with a guaranteed error bound.

    Intended for prediction logs that are too large to rank frequently.
    """
    return ranking.approx_roc_auc(scores(spark, data_dir), SPEC)


def per_label_metrics_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add exact ROC AUC to each model's per-label metrics."""
    metrics_df = per_label_metrics(spark, data_dir)
    return comparison.with_auc(metrics_df, per_label_roc_auc(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-label metrics with micro, macro, weighted and samples averages."""
    return metrics.classification_report(load_outcome_counts(spark, data_dir), SPEC)


def compare_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of overall metrics per model, in report order."""
    auc_df = per_label_roc_auc(spark, data_dir)
    return comparison.compare_overall(
        load_outcome_counts(spark, data_dir), auc_df, SPEC
    )


def compare_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models per label, using the schema of a study's per-label result file."""
    return comparison.compare_per_label(load_outcome_counts(spark, data_dir), SPEC)


def compare_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models on single-label versus multi-label comments."""
    return metrics.labelled_group_performance(
        load_outcome_counts(spark, data_dir), SPEC
    )


def compare_partial_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often models detect a toxic comment but miss its rare label."""
    return errors.rare_partial_misses(load_outcome_counts(spark, data_dir), SPEC)


def rare_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rare-label metrics for all models, from stored probabilities or raw logits."""
    examples = to_examples(validate_corpus(corpus(spark, data_dir), SPEC), SPEC)
    logits_df = read_table(spark, data_dir, NEURAL_OUTPUTS)
    counts_by_source = {
        "scores": load_outcome_counts(spark, data_dir),
        "logits": alignment.count_aligned_outcomes(logits_df, examples, SPEC),
    }
    return comparison.rare_label_metrics(
        union_model_scores(counts_by_source, "source"), SPEC, ["source", "model"]
    )


def extended_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's metric tables and return its seven overall metrics."""
    scores_df = read_table(spark, data_dir, VALIDATION_SCORES)
    return evaluation.run_extended_evaluation(
        scores_df, make_unique_path(spark, "evaluation"), SPEC
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one summary table of the corpus size and all models' metrics."""
    scores_df = read_table(spark, data_dir, VALIDATION_SCORES)
    output_dir = make_unique_path(spark, "summary")
    return evaluation.write_run_summary(
        scores_df, corpus(spark, data_dir), output_dir, SPEC
    )


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return all stored predictions with text, predicted labels and label counts."""
    scores_df = read_table(spark, data_dir, VALIDATION_SCORES)
    output_dir = make_unique_path(spark, "predictions")
    return evaluation.export_predictions(
        scores_df, load_text_corpus(spark, data_dir), output_dir, SPEC
    )
