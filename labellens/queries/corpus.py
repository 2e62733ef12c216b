"""Queries that load, clean, profile and split the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labellens.functions.expressions import columns
from labellens.operators import prepare, profile, splits
from labellens.plans.ingest import run_corpus_ingest
from labellens.plans.profile import run_corpus_profile
from labellens.queries.inputs import CORPUS_FILES, SPEC, corpus, load_text_corpus
from labellens.runtime import make_unique_path
from labellens.sources import deliveries
from labellens.sources.corpus import export_corpus
from labellens.sources.tables import read_table, repartition_small_scan


def _read_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, CORPUS_FILES))


def _load_row_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_row_patterns(
        prepare.validate_corpus(corpus(spark, data_dir), SPEC), SPEC
    )


def _load_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.drop_incomplete_rows(load_text_corpus(spark, data_dir), SPEC)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.to_examples(
        prepare.drop_incomplete_rows(corpus(spark, data_dir), SPEC), SPEC
    )


def corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files into a corpus table and return its records with cleaned text."""
    output_dir = make_unique_path(spark, "corpus_ingest")
    return run_corpus_ingest(
        _read_corpus_files(spark, data_dir), output_dir, SPEC
    ).drop(SPEC.text_col)


def corpus_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source file for missing columns, incomplete records and non-binary labels."""
    return deliveries.validate_deliveries(
        _read_corpus_files(spark, data_dir), SPEC
    ).verdicts


def label_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each label's distinct values in the source files to find non-binary labels."""
    validation = deliveries.validate_deliveries(
        _read_corpus_files(spark, data_dir), SPEC
    )
    return deliveries.profile_label_values(validation, SPEC)


def corpus_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as CSV with a header and read it back."""
    return export_corpus(
        load_text_corpus(spark, data_dir), make_unique_path(spark, "corpus_csv"), SPEC
    )


def corpus_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all data-quality and label reports and return their metrics in one table."""
    output_dir = make_unique_path(spark, "corpus_profile")
    return run_corpus_profile(
        load_text_corpus(spark, data_dir), output_dir, SPEC
    ).figures()


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column."""
    return profile.missing_values(
        profile.count_row_patterns(corpus(spark, data_dir), SPEC), SPEC
    )


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete rows with cleaned text, text lengths and label counts."""
    return prepare.clean_comments(
        prepare.validate_corpus(load_text_corpus(spark, data_dir), SPEC), SPEC
    )


def corrupted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments whose text was replaced with a spreadsheet error value."""
    return prepare.corrupted_rows(
        prepare.drop_incomplete_rows(corpus(spark, data_dir), SPEC), SPEC
    )


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids and cleaned texts, excluding the first occurrence of each."""
    metadata_df = profile.extract_text_metadata(
        _load_complete_rows(spark, data_dir), SPEC
    )
    return profile.duplicate_summary(metadata_df, SPEC)


def approx_duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct and duplicate counts of ids and cleaned texts without shuffling them."""
    return profile.approx_duplicate_summary(_load_complete_rows(spark, data_dir), SPEC)


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise comment lengths in characters and words, with exact quartiles."""
    return profile.text_length_stats(
        profile.extract_text_metadata(_load_complete_rows(spark, data_dir), SPEC)
    )


def approx_text_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of comment length."""
    metadata_df = profile.extract_text_metadata(
        _load_complete_rows(spark, data_dir), SPEC
    )
    return profile.approx_text_length_quartiles(metadata_df)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's positive count and rate to measure class imbalance."""
    return profile.label_distribution(_load_row_patterns(spark, data_dir), SPEC)


def label_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments with zero, at least one, exactly one and multiple positive labels."""
    return profile.label_count_summary(_load_row_patterns(spark, data_dir), SPEC)


def cooccurrence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label co-occurrence matrix."""
    return profile.cooccurrence_matrix(_load_row_patterns(spark, data_dir), SPEC)


def pairwise_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all label pairs by co-occurrence count."""
    return profile.pairwise_cooccurrence(_load_row_patterns(spark, data_dir), SPEC)


def label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each comment into label pairs so co-occurrences can be traced to comments."""
    return profile.explode_label_pairs(
        prepare.validate_corpus(corpus(spark, data_dir), SPEC), SPEC
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete rows to a deterministic, approximate 80/20 train/validation split."""
    return splits.holdout_split(_load_examples(spark, data_dir).select("id"))


def exact_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete rows to a deterministic, exact 80/20 train/validation split."""
    ids_df = _load_examples(spark, data_dir).select("id")
    return splits.holdout_split(ids_df, splits.SplitSettings(exact=True))


def debug_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 3,000 training and 1,000 validation comments for smoke tests."""
    sample_df = splits.debug_subset(
        splits.holdout_split(_load_examples(spark, data_dir)), SPEC
    )
    label_cols = {label: f"true_{label}" for label in SPEC.labels}
    return prepare.with_clean_text(sample_df).select(
        "split",
        "position",
        "id",
        *columns(comment_text_clean="comment_text", **label_cols),
    )
