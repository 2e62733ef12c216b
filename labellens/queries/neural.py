"""Queries for neural model input preparation, training, inference and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labellens.operators import alignment
from labellens.operators.features import Embedding
from labellens.operators.predictions import select_prediction_columns
from labellens.operators.prepare import (
    to_examples,
    drop_incomplete_rows,
    validate_corpus,
    with_clean_text,
)
from labellens.operators.subwords import with_label_vector
from labellens.plans import neural, training
from labellens.queries.inputs import (
    EMBEDDINGS,
    NEURAL_OUTPUTS,
    SPEC,
    corpus,
    load_text_corpus,
    load_text_examples,
)
from labellens.runtime import make_unique_path
from labellens.sources.models import load_attention_encoder, load_encoder, load_network
from labellens.sources.tables import read_table

STORED_EMBEDDING = Embedding(width=32)


def label_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's cleaned text with its labels as a float vector."""
    examples = with_clean_text(
        training.split_examples(load_text_corpus(spark, data_dir), SPEC)
    )
    vectorized_df = with_label_vector(examples, SPEC).withColumnRenamed(
        "comment_text", "text"
    )
    return vectorized_df.select("id", "split", "text", "labels")


def encode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and validation datasets and return token IDs and attention masks."""
    encoder, _ = load_encoder(spark, data_dir)
    output_dir = make_unique_path(spark, "encoded")
    encoded_df = neural.export_datasets(
        load_text_corpus(spark, data_dir), encoder, output_dir, SPEC
    )
    return encoded_df.select("id", "input_ids", "attention_mask")


def batch_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved network's probabilities for every complete corpus row."""
    examples = load_text_examples(spark, data_dir)
    encoder, network = load_network(spark, data_dir)
    scored_df = neural.score_with_network(
        examples, encoder, network, neural.SAVED_NETWORK, SPEC
    )
    return scored_df.select("id", *SPEC.per_label("prob"))


def embed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return comment embeddings from the pretrained attention encoder."""
    pretrained = load_attention_encoder(spark, data_dir)
    output_dir = make_unique_path(spark, "embedded")
    return neural.export_embeddings(
        load_text_corpus(spark, data_dir), *pretrained, output_dir, SPEC
    )


def neural_smoke_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke test the saved network on a small validation sample before an expensive full run."""
    encoder, network = load_network(spark, data_dir)
    output_dir = make_unique_path(spark, "neural_smoke")
    return neural.run_neural_smoke(
        corpus(spark, data_dir), encoder, network, output_dir, SPEC
    )


def neural_finetune_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the pretrained encoder for two epochs and return overall validation metrics."""
    encoder, embeddings = load_encoder(spark, data_dir)
    comments = load_text_corpus(spark, data_dir)
    output_dir = make_unique_path(spark, "neural_finetune")
    return neural.run_neural_finetune(comments, encoder, embeddings, output_dir, SPEC)


def fit_encoder_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a multi-label classification head on frozen encoder embeddings."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    return training.run_encoder_head(
        corpus(spark, data_dir), embeddings, STORED_EMBEDDING, SPEC
    )


def logits_to_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw logits to probabilities and predictions."""
    return alignment.logits_to_scored(read_table(spark, data_dir, NEURAL_OUTPUTS), SPEC)


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join external predictions to their comment text and ground-truth labels."""
    examples = to_examples(validate_corpus(corpus(spark, data_dir), SPEC), SPEC)
    outputs = read_table(spark, data_dir, NEURAL_OUTPUTS)
    return select_prediction_columns(
        alignment.align_predictions(outputs, examples, SPEC), SPEC
    )


def alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's output counts by alignment status and its unscored comment count."""
    examples = to_examples(drop_incomplete_rows(corpus(spark, data_dir), SPEC), SPEC)
    return alignment.audit_alignment(
        read_table(spark, data_dir, NEURAL_OUTPUTS), examples, SPEC
    )


def neural_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the neural outputs, write the result files and return the overall metrics."""
    outputs = read_table(spark, data_dir, NEURAL_OUTPUTS)
    output_dir = make_unique_path(spark, "neural_evaluation")
    return neural.run_neural_evaluation(
        outputs, corpus(spark, data_dir), output_dir, SPEC
    )
