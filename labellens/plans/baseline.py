"""The baseline job: profile a corpus, train one classifier per label and evaluate the model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from labellens.functions.expressions import columns
from labellens.operators import comparison, metrics
from labellens.operators.predictions import (
    explode_label_errors,
    prediction_table,
    filter_misclassified,
)
from labellens.plans.evaluation import write_error_slices
from labellens.plans.profile import run_corpus_profile
from labellens.plans.training import (
    TextModels,
    TrainingSettings,
    split_examples,
    train_models,
)
from labellens.runtime import cached, checkpointed, run_concurrently
from labellens.sources.reports import write_reports
from labellens.spec import BASELINE, LabelSpec


@dataclass(frozen=True, eq=False)
class BaselineRun:
    """The trained baseline model and its per-label validation metrics."""

    trained: TextModels
    per_label: DataFrame


def write_baseline_reports(
    scored: DataFrame,
    outcomes: DataFrame,
    corpus_size: DataFrame,
    output: str,
    spec: LabelSpec,
) -> None:
    """Write a model's metrics, summary, predictions and errors."""
    reports = {
        "validation_predictions": prediction_table(scored, spec),
        "overall_metrics": comparison.basic_metrics(outcomes, spec),
        "per_label_metrics": metrics.per_label_metrics(outcomes, spec),
        "classification_report": metrics.classification_report(outcomes, spec),
        "run_summary": comparison.run_summary(corpus_size, outcomes, spec),
    }
    run_concurrently(
        scored.sparkSession,
        lambda: write_error_slices(
            explode_label_errors(filter_misclassified(scored, spec), spec), output, spec
        ),
        lambda: write_reports(reports, output),
    )


def run_baseline(
    corpus: DataFrame,
    output: str,
    spec: LabelSpec,
    settings: TrainingSettings = TrainingSettings(),
) -> BaselineRun:
    """Validate and profile the corpus, train on TF-IDF features, and write the reports and model.

    Raises:
        ValueError: If a required column is missing or a label is not 0 or 1; nothing is written.
    """
    spark = corpus.sparkSession
    examples = split_examples(corpus, spec, settings.split)
    trained, profile = run_concurrently(
        spark,
        lambda: train_models(examples, spec, [BASELINE], settings),
        lambda: run_corpus_profile(corpus, output, spec),
    )
    with cached(trained.score_validation()) as scored:
        outcomes = checkpointed(metrics.count_outcomes(scored, spec))
        run_concurrently(
            spark,
            lambda: write_baseline_reports(
                scored, outcomes, profile.size, output, spec
            ),
            lambda: trained.save(output),
        )
    count_cols = columns(
        validation_count="positive_count_in_validation + false_positive + true_negative"
    )
    return BaselineRun(
        trained,
        metrics.per_label_metrics(outcomes, spec, by=()).select("*", *count_cols),
    )
