"""Queries for text feature extraction and linear model training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline_outer

from labellens.operators import errors, features, logistic, metrics, vocabulary
from labellens.operators.predictions import select_prediction_columns
from labellens.operators.prepare import to_examples, validate_corpus
from labellens.operators.scoring import coefficient_table
from labellens.operators.splits import (
    SPLIT_FILTERS,
    INNER_TRAIN,
    TRAIN,
    VALIDATION,
    holdout_split,
)
from labellens.operators.thresholds import DEFAULT, compare_thresholds
from labellens.plans import training
from labellens.plans.baseline import run_baseline
from labellens.plans.mitigation import run_imbalance_mitigation
from labellens.plans.selection import DEFAULT_CANDIDATES, run_model_selection
from labellens.plans.study import run_full_study
from labellens.queries.inputs import (
    NEURAL_RESULTS,
    SPEC,
    corpus,
    load_text_corpus,
    load_text_examples,
)
from labellens.runtime import make_unique_path
from labellens.sources.models import load_text_model
from labellens.sources.reports import write_reports
from labellens.sources.tables import read_table, repartition_small_scan
from labellens.sources.workspace import workspace
from labellens.spec import BALANCED, BASELINE, DEFAULT_THRESHOLD, LabelSpec

RATED_DOCUMENTS = LabelSpec(
    labels=("quality", "toxic"), id_col="doc_id", text_col="text"
)


def _load_split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.split_examples(load_text_corpus(spark, data_dir), SPEC)


def _fit_coefficients(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    trained = training.train_models(
        _load_split_examples(spark, data_dir), SPEC, [model_name]
    )
    return coefficient_table(spark, trained.tfidf, trained.models[model_name], SPEC)


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unigrams and bigrams of each comment."""
    return vocabulary.with_terms(load_text_examples(spark, data_dir)).select(
        "id", "terms"
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50,000 terms in the training split with their IDF weights."""
    examples = holdout_split(load_text_examples(spark, data_dir))
    return vocabulary.fit_vocabulary(examples.filter(SPLIT_FILTERS[TRAIN]))


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TF-IDF weights with one row per comment and term.

    A comment with no in-vocabulary terms gets a single row with a null term and weight.
    """
    examples = holdout_split(load_text_examples(spark, data_dir))
    tfidf_df = features.tfidf_transform(
        examples, training.fit_features(examples, [TRAIN])[TRAIN]
    )
    return tfidf_df.select("id", "split", inline_outer("weights"))


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and feature matrix size of each split, for sizing a training run."""
    return training.dataset_shape(holdout_split(load_text_examples(spark, data_dir)))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that offset label imbalance in the training split."""
    examples = training.split_examples(corpus(spark, data_dir), SPEC)
    return logistic.compute_balanced_weights(
        examples.filter(SPLIT_FILTERS[TRAIN]), SPEC
    )


def fit_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic regression per label and return the coefficients."""
    return _fit_coefficients(spark, data_dir, BASELINE)


def fit_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one class-weighted logistic regression per label and return the coefficients."""
    return _fit_coefficients(spark, data_dir, BALANCED)


def validation_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation split with the baseline and class-weighted models."""
    trained = training.train_models(
        _load_split_examples(spark, data_dir), SPEC, [BASELINE, BALANCED]
    )
    return select_prediction_columns(trained.score_validation(), SPEC)


def fit_threshold_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune per-label thresholds on an inner training split, then write and return the report."""
    examples = _load_split_examples(spark, data_dir)
    inner_tfidf = training.fit_features(examples, [INNER_TRAIN])[INNER_TRAIN]
    report = training.tune_thresholds(examples, inner_tfidf, SPEC)
    write_reports(
        {"threshold_report": report}, make_unique_path(spark, "threshold_tuning")
    )
    return report


def balanced_partial_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-weighted model from raw comments and return its partial misses by split."""
    examples = _load_split_examples(spark, data_dir)
    scored_df = training.train_models(examples, SPEC, [BALANCED]).score(examples)
    outcomes = metrics.count_outcomes(scored_df, SPEC, by=["split"])
    split_outcomes = metrics.ensure_groups(outcomes, "split", [TRAIN, VALIDATION])
    return errors.partial_misses(split_outcomes, SPEC, by=["split"]).drop(
        "is_rare_label"
    )


def baseline_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline job end to end and return its per-label metrics."""
    output_dir = make_unique_path(spark, "baseline")
    return run_baseline(load_text_corpus(spark, data_dir), output_dir, SPEC).per_label


def imbalance_mitigation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline, threshold-tuned and class-weighted models per label."""
    output_dir = make_unique_path(spark, "imbalance_mitigation")
    return run_imbalance_mitigation(load_text_corpus(spark, data_dir), output_dir, SPEC)


def model_selection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four feature and regularization settings and flag the best on the tuning split."""
    output_dir = make_unique_path(spark, "model_selection")
    return run_model_selection(
        load_text_corpus(spark, data_dir), DEFAULT_CANDIDATES, output_dir, SPEC
    )


def full_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study and return the overall comparison of its four models."""
    neural_results = read_table(spark, data_dir, NEURAL_RESULTS)
    return run_full_study(
        load_text_corpus(spark, data_dir),
        neural_results,
        make_unique_path(spark, "study"),
        SPEC,
    )


def other_corpus_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline job on rated documents, which have integer IDs and two custom labels."""
    documents = read_table(spark, data_dir, "documents")
    rated_df = documents.join(
        read_table(spark, data_dir, "labels"), RATED_DOCUMENTS.id_col
    )
    with workspace(spark) as work:
        staged_df = repartition_small_scan(
            work.store(rated_df.select(*RATED_DOCUMENTS.required))
        )
        trained = run_baseline(
            staged_df, make_unique_path(spark, "baseline"), RATED_DOCUMENTS
        ).trained
        train_df = trained.examples.filter(SPLIT_FILTERS[TRAIN])
        return training.compute_holdout_metrics(
            trained.score_validation(), train_df, RATED_DOCUMENTS
        )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a saved linear model's probabilities and predictions for non-null comments."""
    comments = load_text_corpus(spark, data_dir).select("id", "comment_text")
    scored_df = load_text_model(spark, data_dir, SPEC).score(comments)
    return scored_df.select("id", *SPEC.per_label("prob", "pred"))


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a saved linear model on the corpus at the default (0.5) and saved thresholds."""
    model = load_text_model(spark, data_dir, SPEC)
    scored_df = model.score(
        to_examples(validate_corpus(load_text_corpus(spark, data_dir), SPEC), SPEC)
    )
    variants = {
        DEFAULT: [DEFAULT_THRESHOLD] * len(SPEC.labels),
        "saved": model.linear.label_thresholds(),
    }
    return compare_thresholds(scored_df, variants, SPEC)
