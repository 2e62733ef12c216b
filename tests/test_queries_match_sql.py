"""Every query that SQL can state gives that SQL's result, on ordinary, awkward and empty tables."""

from __future__ import annotations

from functools import partial

import pytest

from labellens.queries import (
    corpus,
    corpus_sql,
    errors,
    errors_sql,
    evaluation,
    evaluation_sql,
    linear,
    linear_sql,
    neural,
    neural_sql,
    results,
    results_sql,
    streams,
    streams_sql,
    thresholds,
    thresholds_sql,
)
from labellens.runtime import run_concurrently
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    corpus.corpus_csv_round_trip: corpus_sql.CORPUS_CSV_ROUND_TRIP,
    corpus.corpus_profile_run: corpus_sql.PROFILE_METRICS,
    corpus.missing_values: corpus_sql.MISSING_VALUES,
    corpus.clean_comments: corpus_sql.CLEAN_COMMENTS,
    corpus.corrupted_rows: corpus_sql.CORRUPTED_ROWS,
    corpus.duplicate_summary: corpus_sql.DUPLICATE_SUMMARY,
    corpus.text_length_stats: corpus_sql.TEXT_LENGTH_STATS,
    corpus.label_distribution: corpus_sql.LABEL_DISTRIBUTION,
    corpus.label_count_summary: corpus_sql.LABEL_COUNT_SUMMARY,
    corpus.cooccurrence_matrix: corpus_sql.COOCCURRENCE_MATRIX,
    corpus.pairwise_cooccurrence: corpus_sql.PAIRWISE_COOCCURRENCE,
    corpus.label_pairs: corpus_sql.LABEL_PAIRS,
    corpus.holdout_split: corpus_sql.HOLDOUT_SPLIT,
    corpus.exact_holdout_split: corpus_sql.EXACT_HOLDOUT_SPLIT,
    corpus.debug_subset: corpus_sql.DEBUG_SUBSET,
    linear.ngram_terms: linear_sql.NGRAM_TERMS,
    linear.fit_vocabulary: linear_sql.VOCABULARY,
    linear.tfidf_transform: linear_sql.TFIDF_WEIGHTS,
    linear.dataset_shape: linear_sql.DATASET_SHAPE,
    linear.balanced_weights: linear_sql.BALANCED_WEIGHTS,
    linear.score_saved_model: linear_sql.SAVED_MODEL_SCORES,
    linear.saved_model_evaluation: linear_sql.SAVED_MODEL_EVALUATION,
    neural.label_vectors: neural_sql.LABEL_VECTORS,
    neural.logits_to_scored: neural_sql.SCORED_LOGITS,
    neural.align_predictions: neural_sql.ALIGNED_PREDICTIONS,
    neural.alignment_audit: neural_sql.ALIGNMENT_AUDIT,
    neural.neural_evaluation_run: neural_sql.NEURAL_OVERALL,
    evaluation.per_label_metrics: evaluation_sql.PER_LABEL_METRICS,
    evaluation.per_label_roc_auc: evaluation_sql.PER_LABEL_ROC_AUC,
    evaluation.per_label_metrics_extended: evaluation_sql.PER_LABEL_METRICS_EXTENDED,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.compare_overall: evaluation_sql.OVERALL_COMPARISON,
    evaluation.compare_per_label: evaluation_sql.PER_LABEL_COMPARISON,
    evaluation.compare_groups: evaluation_sql.GROUP_COMPARISON,
    evaluation.compare_partial_misses: evaluation_sql.PARTIAL_MISS_COMPARISON,
    evaluation.rare_label_metrics: evaluation_sql.RARE_LABEL_METRICS,
    evaluation.extended_evaluation_run: evaluation_sql.EXTENDED_OVERALL_METRICS,
    evaluation.run_summary: evaluation_sql.RUN_SUMMARY,
    evaluation.prediction_table: evaluation_sql.PREDICTION_TABLE,
    errors.error_analysis_run: errors_sql.PARTIAL_MISSES,
    errors.group_performance: errors_sql.GROUP_PERFORMANCE,
    errors.cooccurrence_errors: errors_sql.COOCCURRENCE_ERRORS,
    errors.label_set_confusion: errors_sql.LABEL_SET_CONFUSION,
    errors.partial_miss_examples: errors_sql.PARTIAL_MISS_EXAMPLES,
    errors.representative_errors: errors_sql.REPRESENTATIVE_ERRORS,
    errors.error_slices: errors_sql.ERROR_SLICES,
    errors.errors_by_text_length: errors_sql.ERRORS_BY_TEXT_LENGTH,
    errors.error_terms: errors_sql.ERROR_TERMS,
    errors.errors_against_baseline: errors_sql.ERRORS_AGAINST_BASELINE,
    errors.shared_errors: errors_sql.SHARED_ERRORS,
    thresholds.precision_recall_curve: thresholds_sql.PRECISION_RECALL_CURVE,
    thresholds.threshold_report: thresholds_sql.THRESHOLD_REPORT,
    thresholds.apply_thresholds: thresholds_sql.TUNED_DECISIONS,
    thresholds.tuned_per_label_comparison: thresholds_sql.TUNED_PER_LABEL_COMPARISON,
    thresholds.tuned_group_comparison: thresholds_sql.TUNED_GROUP_COMPARISON,
    thresholds.tuned_partial_miss_comparison: thresholds_sql.TUNED_PARTIAL_MISS_COMPARISON,
    results.result_file_check: results_sql.RESULT_FILE_CHECK,
    results.union_results: results_sql.COMBINED_RESULTS,
    results.results_upsert: results_sql.CURRENT_RESULTS,
    results.final_comparison_run: results_sql.FINAL_OVERALL,
    results.cross_study_summary_run: results_sql.GAINS_OVER_BASELINE,
    results.final_per_label_comparison: results_sql.FINAL_PER_LABEL,
    results.final_group_comparison: results_sql.FINAL_GROUPS,
    results.final_partial_miss_comparison: results_sql.FINAL_PARTIAL_MISSES,
    results.f1_by_model: results_sql.F1_BY_MODEL,
    results.rare_recall_pivot: results_sql.RARE_RECALL_PIVOT,
    results.partial_miss_pivot: results_sql.PARTIAL_MISS_PIVOT,
    streams.stream_score_comments: streams_sql.COMMENT_FLAGS,
    streams.stream_daily_label_metrics: streams_sql.DAILY_LABEL_METRICS,
    streams.stream_neural_partial_misses: streams_sql.NEURAL_PARTIAL_MISSES,
}

QUERIES_REQUIRING_VOCABULARY = (
    linear.fit_vocabulary,
    linear.tfidf_transform,
    linear.dataset_shape,
)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query(spark, small_dir, awkward_dir, empty_dir, query):
    def check(data_dir: str) -> None:
        if data_dir == empty_dir and query in QUERIES_REQUIRING_VOCABULARY:
            with pytest.raises(ValueError, match="vocabulary"):
                query(spark, data_dir)
        else:
            assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    run_concurrently(
        spark,
        *(partial(check, folder) for folder in (small_dir, awkward_dir, empty_dir)),
    )
