"""Model-agnostic jobs that evaluate stored predictions.

``scores`` has the columns ``score_id``, ``model``, ``id``, ``true_<label>`` and ``prob_<label>``.
Rows with an invalid probability are skipped, and a label is predicted at probability >= 0.5.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from labellens.functions.expressions import columns, literal
from labellens.operators import comparison, error_texts, errors, metrics, predictions
from labellens.operators.prepare import drop_incomplete_rows
from labellens.operators.ranking import roc_auc
from labellens.operators.score_counts import MICRO_LABEL
from labellens.operators.thresholds import threshold_report
from labellens.runtime import checkpointed, run_concurrently
from labellens.sources.files import exists
from labellens.sources.reports import report_path, write_csv, write_reports
from labellens.sources.tables import write_table
from labellens.spec import LabelSpec


def predict_at_default_threshold(scores: DataFrame, spec: LabelSpec) -> DataFrame:
    """Drop rows with invalid scores and add predictions at the default threshold."""
    return predictions.add_predictions(
        predictions.filter_valid_scores(scores, spec), spec
    )


def compute_outcomes_and_auc(
    predictions_df: DataFrame,
    spec: LabelSpec,
    score: str = "prob",
    pooled: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Compute outcome counts and AUCs, the two small tables that all metric reports derive from."""
    outcomes, auc = run_concurrently(
        predictions_df.sparkSession,
        lambda: checkpointed(metrics.count_outcomes(predictions_df, spec)),
        lambda: checkpointed(roc_auc(predictions_df, spec, score=score, pooled=pooled)),
    )
    return outcomes, auc


def build_extended_reports(
    outcomes: DataFrame, pooled_auc: DataFrame, spec: LabelSpec
) -> dict[str, DataFrame]:
    """Build overall and per-label metrics with exact match and ROC AUC, keyed by report name."""
    auc = pooled_auc.filter(f"label != {literal(MICRO_LABEL)}")
    per_label = metrics.per_label_metrics(outcomes, spec)
    return {
        "extended_overall_metrics": comparison.extended_metrics(
            outcomes, pooled_auc, spec
        ),
        "per_label_roc_auc": auc,
        "per_label_metrics_extended": comparison.with_auc(per_label, auc),
    }


def run_extended_evaluation(
    scores: DataFrame, output: str, spec: LabelSpec
) -> DataFrame:
    """Write the extended reports and return each model's overall metrics."""
    reports = build_extended_reports(
        *compute_outcomes_and_auc(
            predict_at_default_threshold(scores, spec), spec, pooled=True
        ),
        spec,
    )
    write_reports(reports, output)
    return reports["extended_overall_metrics"]


def build_error_reports(outcomes: DataFrame, spec: LabelSpec) -> dict[str, DataFrame]:
    """Build the error analysis tables, keyed by report name."""
    return {
        "partial_misses": errors.partial_misses(outcomes, spec),
        "group_performance": metrics.group_performance(outcomes, spec),
        "cooccurrence_errors": errors.cooccurrence_errors(outcomes, spec),
    }


def build_example_reports(
    predictions_df: DataFrame, spec: LabelSpec
) -> dict[str, DataFrame]:
    """Build tables of the highest-confidence errors, keyed by report name."""
    return {
        "partial_miss_examples": error_texts.partial_miss_examples(
            predictions_df, spec
        ),
        "representative_errors": error_texts.representative_errors(
            predictions_df, spec
        ),
    }


def run_error_analysis(
    scores: DataFrame, corpus: DataFrame, output: str, spec: LabelSpec
) -> DataFrame:
    """Write the error tables and examples, and return the partial misses.

    The corpus is only used to look up the example texts.
    """
    predictions_df = predict_at_default_threshold(scores, spec)
    example_reports = build_example_reports(predictions_df, spec)
    outcomes, examples = run_concurrently(
        scores.sparkSession,
        lambda: checkpointed(metrics.count_outcomes(predictions_df, spec)),
        lambda: error_texts.with_example_texts(
            list(example_reports.values()), corpus, spec
        ),
    )
    reports = build_error_reports(outcomes, spec) | dict(zip(example_reports, examples))
    write_reports(reports, output)
    return reports["partial_misses"]


def export_predictions(
    scores: DataFrame, corpus: DataFrame, output: str, spec: LabelSpec
) -> DataFrame:
    """Export valid scores with their text, predicted labels and label counts to Parquet and CSV."""
    scores_with_text = predictions.join_comment_texts(
        predictions.filter_valid_scores(scores, spec), corpus, spec
    )
    table = predictions.prediction_table(
        predictions.add_predictions(scores_with_text, spec), spec
    )
    stored = write_table(table, output, "predictions")
    write_csv(stored, report_path(output, "predictions"))
    return stored


def write_error_slices(error_rows: DataFrame, output: str, spec: LabelSpec) -> None:
    """Write errors partitioned by error type and label; empty partitions get a header-only CSV."""
    spark = error_rows.sparkSession
    path = report_path(output, "error_slices")
    write_csv(error_rows, path, ["error_type", "label"])
    partition_folders = [
        f"{path}/error_type={error_type}/label={label}"
        for error_type in ("false_positive", "false_negative")
        for label in spec.labels
    ]
    empty_df = error_rows.drop("error_type", "label").limit(0)
    missing_folders = [
        folder for folder in partition_folders if not exists(spark, folder)
    ]
    run_concurrently(
        spark, *(partial(write_csv, empty_df, folder) for folder in missing_folders)
    )


def export_error_slices(
    scores: DataFrame, corpus: DataFrame, output: str, spec: LabelSpec
) -> DataFrame:
    """Export all false positives and false negatives with their text to Parquet and CSV."""
    misclassified = predictions.filter_misclassified(
        predict_at_default_threshold(scores, spec), spec
    )
    slices = predictions.explode_label_errors(
        predictions.join_comment_texts(misclassified, corpus, spec), spec
    )
    stored = write_table(slices, output, "error_slices")
    write_error_slices(stored, output, spec)
    return stored


def write_run_summary(
    scores: DataFrame, corpus: DataFrame, output: str, spec: LabelSpec
) -> DataFrame:
    """Write and return the corpus size, the threshold and all models' metrics as one table."""
    corpus_size = drop_incomplete_rows(corpus, spec).agg(*columns(n_rows="count(*)"))
    outcomes = metrics.count_outcomes(predict_at_default_threshold(scores, spec), spec)
    summary = checkpointed(comparison.run_summary(corpus_size, outcomes, spec))
    write_reports({"run_summary": summary}, output)
    return summary


def run_threshold_tuning(
    tuning_scores: DataFrame, output: str, spec: LabelSpec
) -> DataFrame:
    """Write and return the best threshold per model and label, with its gain over 0.5."""
    best_thresholds = threshold_report(
        predictions.filter_valid_scores(tuning_scores, spec), spec
    )
    report = checkpointed(best_thresholds.drop("row_count", "positive_count"))
    write_reports({"threshold_report": report}, output)
    return report
