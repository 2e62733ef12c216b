"""Queries that merge the saved results of earlier studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labellens.operators import results
from labellens.operators.results import (
    GROUP,
    OVERALL,
    PARTIAL_MISS,
    PER_LABEL,
    RESULT_KEY,
)
from labellens.plans.comparison import run_cross_study_summary, run_final_comparison
from labellens.queries.inputs import LINEAR_RESULTS, NEURAL_RESULTS, SPEC
from labellens.runtime import make_unique_path
from labellens.sources.result_store import merge_results, read_results
from labellens.sources.tables import read_table


def _read_result_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, LINEAR_RESULTS), read_table(
        spark, data_dir, NEURAL_RESULTS
    )


def _current(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return results.get_current_results_by_kind(
        union_results(spark, data_dir), kind, SPEC
    )


def result_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the eight expected result files are missing for each study."""
    return results.check_result_files(*_read_result_tables(spark, data_dir))


def union_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the linear results with the neural results from final runs."""
    return results.union_results(*_read_result_tables(spark, data_dir))


def results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the linear results, upsert the neural results and return the stored table."""
    linear_results, neural_results = _read_result_tables(spark, data_dir)
    store_path = make_unique_path(spark, "current_results")
    merge_results(results.prepare_linear_results(linear_results), store_path)
    merge_results(results.prepare_neural_results(neural_results), store_path)
    combined_df = results.union_results(linear_results, neural_results)
    non_key_cols = [name for name in combined_df.columns if name not in RESULT_KEY]
    return read_results(spark, store_path, combined_df.schema).select(
        *RESULT_KEY, *non_key_cols
    )


def final_comparison_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each complete study's final tables and chart data and return the overall comparison."""
    output_dir = make_unique_path(spark, "final_comparison")
    return run_final_comparison(*_read_result_tables(spark, data_dir), output_dir, SPEC)


def cross_study_summary_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each model's gains and win counts against the baseline across studies."""
    return run_cross_study_summary(
        *_read_result_tables(spark, data_dir), make_unique_path(spark, "cross_study")
    )


def final_per_label_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each study's models per label and flag the rare labels."""
    return results.final_per_label(_current(spark, data_dir, PER_LABEL), SPEC)


def final_group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each study's models on single-label and multi-label comments."""
    return results.final_table(_current(spark, data_dir, GROUP), GROUP, SPEC)


def final_partial_miss_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each study's models on rare-label partial misses."""
    return results.final_table(
        _current(spark, data_dir, PARTIAL_MISS), PARTIAL_MISS, SPEC
    )


def f1_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for micro and macro F1 by study and model, in report order."""
    return results.f1_by_model(
        results.final_overall(_current(spark, data_dir, OVERALL), SPEC)
    )


def rare_recall_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for rare-label recall by study and model."""
    return results.rare_recall_pivot(_current(spark, data_dir, PER_LABEL), SPEC)


def partial_miss_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for rare-label partial-miss rates by study and model."""
    return results.partial_miss_pivot(_current(spark, data_dir, PARTIAL_MISS), SPEC)
