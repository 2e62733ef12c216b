"""Names and loaders for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labellens.operators.metrics import count_outcomes
from labellens.operators.predictions import add_predictions, filter_valid_scores
from labellens.operators.prepare import to_examples, drop_incomplete_rows
from labellens.sources.tables import read_table, repartition_small_scan
from labellens.spec import TOXIC_COMMENTS

SPEC = TOXIC_COMMENTS

CORPUS = "labelled_comments"
CORPUS_FILES = "corpus_files"
VALIDATION_SCORES = "validation_scores"
TUNING_SCORES = "tuning_scores"
NEURAL_OUTPUTS = "neural_logits"
EMBEDDINGS = "comment_embeddings"
LINEAR_RESULTS = "linear_results"
NEURAL_RESULTS = "neural_results"


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled comments."""
    return read_table(spark, data_dir, CORPUS)


def load_text_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled comments, repartitioning small scans for expensive text processing."""
    return repartition_small_scan(corpus(spark, data_dir))


def load_text_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert complete rows from ``load_text_corpus`` to examples without validating labels."""
    return to_examples(
        drop_incomplete_rows(load_text_corpus(spark, data_dir), SPEC), SPEC
    )


def scores(
    spark: SparkSession, data_dir: str, table: str = VALIDATION_SCORES
) -> DataFrame:
    """Load the valid rows from a table of predicted probabilities."""
    return filter_valid_scores(read_table(spark, data_dir, table), SPEC)


def load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid scores for the validation split and add predictions at a threshold of 0.5."""
    return add_predictions(scores(spark, data_dir), SPEC)


def load_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the output of ``load_predictions`` into outcome counts."""
    return count_outcomes(load_predictions(spark, data_dir), SPEC)
