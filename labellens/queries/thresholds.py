"""Queries that tune decision thresholds on stored scores and evaluate their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labellens.operators import comparison, errors, metrics, ranking, thresholds
from labellens.plans.evaluation import run_threshold_tuning
from labellens.queries.inputs import SPEC, TUNING_SCORES, scores
from labellens.runtime import checkpointed, make_unique_path
from labellens.sources.tables import read_table

_BY_VARIANT = ("model", "variant")


def _build_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.threshold_report(scores(spark, data_dir, TUNING_SCORES), SPEC)


def _variant_outcomes(
    spark: SparkSession, data_dir: str, report: DataFrame
) -> DataFrame:
    variants = thresholds.threshold_variants(scores(spark, data_dir), report, SPEC)
    return metrics.count_outcomes(variants, SPEC, _BY_VARIANT)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve per model and label on the tuning split."""
    return ranking.precision_recall_curve(scores(spark, data_dir, TUNING_SCORES), SPEC)


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the best threshold per model and label, compared with the 0.5 default."""
    tuning_scores = read_table(spark, data_dir, TUNING_SCORES)
    return run_threshold_tuning(
        tuning_scores, make_unique_path(spark, "thresholds"), SPEC
    )


def approx_best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the best threshold per model and label, usually in a single pass."""
    return thresholds.approx_best_thresholds(
        scores(spark, data_dir, TUNING_SCORES), SPEC
    )


def apply_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each model's tuned thresholds to the validation scores."""
    predictions = thresholds.apply_thresholds(
        scores(spark, data_dir), _build_threshold_report(spark, data_dir), SPEC
    )
    prediction_cols = SPEC.per_label("pred")
    return predictions.select(
        "score_id", "model", "id", "is_tuned", *prediction_cols, "num_changed_labels"
    )


def tuned_per_label_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default and tuned thresholds per model and label on the validation split."""
    report = checkpointed(_build_threshold_report(spark, data_dir))
    outcomes = _variant_outcomes(spark, data_dir, report)
    per_label_metrics = comparison.compare_per_label(outcomes, SPEC, _BY_VARIANT)
    return thresholds.with_applied_threshold(per_label_metrics, report)


def tuned_group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default and tuned thresholds on single-label and multi-label comments."""
    outcomes = _variant_outcomes(
        spark, data_dir, _build_threshold_report(spark, data_dir)
    )
    return metrics.labelled_group_performance(outcomes, SPEC, _BY_VARIANT)


def tuned_partial_miss_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rare-label partial misses at the default and tuned thresholds."""
    outcomes = _variant_outcomes(
        spark, data_dir, _build_threshold_report(spark, data_dir)
    )
    return errors.rare_partial_misses(outcomes, SPEC, _BY_VARIANT)
