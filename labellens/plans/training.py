"""Train text classifiers on a labelled corpus."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from labellens.functions.expressions import columns, literal
from labellens.operators.comparison import with_auc
from labellens.operators.features import Embedding, Tfidf, with_entry_counts
from labellens.operators.logistic import SolverSettings, fit_classifiers
from labellens.operators.metrics import label_precision_recall_f1, count_outcomes
from labellens.operators.prepare import to_examples, validate_corpus, with_clean_text
from labellens.operators.ranking import roc_auc
from labellens.operators.relational import aggregate_to_rows
from labellens.operators.scoring import LinearModel, score
from labellens.operators.splits import (
    SPLIT_FILTERS,
    INNER_TRAIN,
    TRAIN,
    TUNE,
    VALIDATION,
    SplitSettings,
    holdout_split,
)
from labellens.operators.thresholds import threshold_report
from labellens.operators.vocabulary import TermSettings, fit_vocabularies
from labellens.runtime import cached, checkpointed, run_concurrently
from labellens.sources.models import save_text_model
from labellens.spec import (
    BALANCED,
    BASELINE,
    DEFAULT_THRESHOLD,
    THRESHOLD_TUNED,
    LabelSpec,
)

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for data splitting, feature extraction and model fitting."""

    split: SplitSettings = SplitSettings()
    terms: TermSettings = TermSettings()
    solver: SolverSettings = SolverSettings()


@dataclass(frozen=True, eq=False)
class TextModels:
    """Fitted classifiers with their shared vocabulary and training/validation examples.

    Attributes:
        threshold_report: Threshold tuning results, or None if no model was tuned.
    """

    examples: DataFrame
    spec: LabelSpec
    tfidf: Tfidf
    models: dict[str, LinearModel]
    solver: SolverSettings
    threshold_report: DataFrame | None = None

    def score(self, examples: DataFrame) -> DataFrame:
        """Score the examples, returning one row per example and model."""
        return score(examples, self.tfidf, self.models, self.spec)

    def score_validation(self) -> DataFrame:
        """Score the validation split and return it with cleaned text."""
        validation_df = self.examples.filter(SPLIT_FILTERS[VALIDATION]).drop(
            "split", "inner_split"
        )
        return self.score(with_clean_text(validation_df))

    def save(self, output_dir: str) -> None:
        """Save each model to ``models/<name>`` for scoring new comments."""
        for name, model in self.models.items():
            spark = self.examples.sparkSession
            model_dir = f"{output_dir}/models/{name}"
            save_text_model(spark, self.tfidf, model, self.solver, model_dir, self.spec)


def split_examples(
    corpus: DataFrame, spec: LabelSpec, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Validate a corpus and assign ``split`` and ``inner_split`` to each complete row."""
    return holdout_split(to_examples(validate_corpus(corpus, spec), spec), settings)


def fit_features(
    examples: DataFrame, splits: Sequence[str], settings: TermSettings = TermSettings()
) -> dict[str, Tfidf]:
    """Fit TF-IDF features on each named split, counting terms only once."""
    vocabularies = fit_vocabularies(
        examples, {name: SPLIT_FILTERS[name] for name in splits}, settings
    )
    return {
        name: Tfidf.from_vocabulary(vocab_df, settings)
        for name, vocab_df in vocabularies.items()
    }


def dataset_shape(
    examples: DataFrame, settings: TermSettings = TermSettings()
) -> DataFrame:
    """Count the rows, columns and non-zero entries in each split's feature matrix."""
    features = fit_features(examples, [TRAIN, INNER_TRAIN], settings)
    fit_splits = {
        TRAIN: TRAIN,
        VALIDATION: TRAIN,
        INNER_TRAIN: INNER_TRAIN,
        TUNE: INNER_TRAIN,
    }
    row_exprs = [
        {
            "split": literal(split),
            "n_rows": f"count_if({SPLIT_FILTERS[split]})",
            "n_columns": f"{features[fit_split].width}L",
            "n_nonzero": f"sum(if({SPLIT_FILTERS[split]}, entry_counts.{fit_split}, 0))",
        }
        for split, fit_split in fit_splits.items()
    ]
    return aggregate_to_rows(with_entry_counts(examples, features), row_exprs)


def tune_thresholds(
    examples: DataFrame,
    inner_tfidf: Tfidf,
    spec: LabelSpec,
    solver: SolverSettings = SolverSettings(),
) -> DataFrame:
    """Fit on the inner training split and select one threshold per label on the tuning split.

    If the tuning split is empty, every label falls back to the default threshold.

    Args:
        inner_tfidf: Features fitted on the inner training split only.
    """
    (model,) = fit_classifiers(
        examples.filter(SPLIT_FILTERS[INNER_TRAIN]), inner_tfidf, spec, settings=solver
    )
    scored_df = score(
        examples.filter(SPLIT_FILTERS[TUNE]), inner_tfidf, {INNER_TRAIN: model}, spec
    )
    with cached(
        scored_df.select("model", *spec.per_label("true", "prob"))
    ) as tuning_df:
        thresholds_df = threshold_report(tuning_df, spec).withColumnRenamed(
            "row_count", "tune_count"
        )
        report = checkpointed(thresholds_df.drop("model"))
    if not report.isEmpty():
        return report
    zero_exprs = {name: f"cast(count(*) AS {dtype})" for name, dtype in report.dtypes}
    default_rows = [
        {
            **zero_exprs,
            "label": literal(label),
            "selected_threshold": literal(DEFAULT_THRESHOLD),
        }
        for label in spec.labels
    ]
    return aggregate_to_rows(report, default_rows)


def _collect_selected_thresholds(report: DataFrame, spec: LabelSpec) -> list[float]:
    rows_by_label = {row.label: row for row in report.collect()}
    if unseen_labels := [
        label for label in spec.labels if rows_by_label[label].positive_count == 0
    ]:
        _logger.warning(
            "No tuning row has %s, so no threshold could be learnt",
            ", ".join(unseen_labels),
        )
    return [rows_by_label[label].selected_threshold for label in spec.labels]


def _fit_models(
    examples: DataFrame,
    tfidf: Tfidf,
    spec: LabelSpec,
    model_names: Sequence[str],
    solver: SolverSettings,
) -> dict[str, LinearModel]:
    """Fit the named models on the training split.

    The baseline predicts positive at probability > 0.5, matching a positive decision value.
    Other models use >= 0.5.
    """
    balanced_flags = [name == BALANCED for name in model_names]
    models = fit_classifiers(
        examples.filter(SPLIT_FILTERS[TRAIN]), tfidf, spec, balanced_flags, solver
    )
    return {
        name: replace(model, strict=name == BASELINE)
        for name, model in zip(model_names, models)
    }


def train_models(
    examples: DataFrame,
    spec: LabelSpec,
    model_names: Sequence[str] = (BASELINE,),
    settings: TrainingSettings = TrainingSettings(),
) -> TextModels:
    """Train the baseline, the class-weighted model or both, sharing passes over the data."""
    if unsupported := [
        name for name in model_names if name not in (BASELINE, BALANCED)
    ]:
        raise ValueError(f"Cannot train {unsupported}")
    tfidf = fit_features(examples, [TRAIN], settings.terms)[TRAIN]
    models = _fit_models(examples, tfidf, spec, model_names, settings.solver)
    return TextModels(examples, spec, tfidf, models, settings.solver)


def train_with_imbalance_mitigation(
    examples: DataFrame,
    spec: LabelSpec,
    settings: TrainingSettings = TrainingSettings(),
) -> TextModels:
    """Train the baseline plus threshold-tuned and class-weighted variants for class imbalance.

    Thresholds are tuned with a separate model and then applied to the baseline.
    """
    features = fit_features(examples, [TRAIN, INNER_TRAIN], settings.terms)
    fitted, report = run_concurrently(
        examples.sparkSession,
        lambda: _fit_models(
            examples, features[TRAIN], spec, [BASELINE, BALANCED], settings.solver
        ),
        lambda: tune_thresholds(examples, features[INNER_TRAIN], spec, settings.solver),
    )
    tuned = replace(
        fitted[BASELINE],
        thresholds=_collect_selected_thresholds(report, spec),
        strict=False,
    )
    models = {
        BASELINE: fitted[BASELINE],
        THRESHOLD_TUNED: tuned,
        BALANCED: fitted[BALANCED],
    }
    return TextModels(examples, spec, features[TRAIN], models, settings.solver, report)


def compute_holdout_metrics(
    scored_df: DataFrame, train_df: DataFrame, spec: LabelSpec
) -> DataFrame:
    """Compute one model's per-label holdout error counts, F1 and AUC, with both split sizes."""
    predictions_df = checkpointed(
        scored_df.select(*spec.per_label("true", "pred", "prob"))
    )
    metrics_df = label_precision_recall_f1(
        count_outcomes(predictions_df, spec, by=()), spec, by=()
    )
    return with_auc(metrics_df, roc_auc(predictions_df, spec, by=()), by=()).select(
        "label",
        *columns(train_count=f"{train_df.count()}L", validation_count="comment_count"),
        *(
            "support",
            "true_positive",
            "false_positive",
            "false_negative",
            "f1",
            "roc_auc",
        ),
    )


def run_encoder_head(
    corpus: DataFrame,
    embeddings_df: DataFrame,
    embedding: Embedding,
    spec: LabelSpec,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train a multi-label classification head on frozen embeddings and return holdout metrics.

    See ``compute_holdout_metrics`` for the output.

    Args:
        embeddings_df: One embedding per ``id``. Comments without a valid embedding are dropped.
    """
    labels_df = to_examples(validate_corpus(corpus, spec), spec).drop("comment_text")
    with cached(
        holdout_split(embedding.attach(labels_df, embeddings_df), settings.split)
    ) as examples:
        train_df = examples.filter(SPLIT_FILTERS[TRAIN])
        (head,) = fit_classifiers(train_df, embedding, spec, settings=settings.solver)
        scored_df = score(
            examples.filter(SPLIT_FILTERS[VALIDATION]), embedding, {"head": head}, spec
        )
        return compute_holdout_metrics(scored_df, train_df, spec)
