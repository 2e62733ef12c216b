"""Neural model jobs: dataset export, fine-tuning, smoke tests and evaluation."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from labellens.functions.expressions import columns, literal
from labellens.operators import comparison, metrics
from labellens.operators.alignment import align_predictions, expand_logits
from labellens.operators.attention import AttentionEncoder
from labellens.operators.finetune import FinetuneSettings, finetune
from labellens.operators.inference import PooledNetwork, batch_infer
from labellens.operators.predictions import select_prediction_columns
from labellens.operators.prepare import (
    select_comments,
    to_examples,
    drop_incomplete_rows,
    validate_corpus,
    with_clean_text,
)
from labellens.operators.results import DEBUG, NEURAL_SOURCE
from labellens.operators.splits import (
    DEBUG_SIZES,
    SPLIT_FILTERS,
    TRAIN,
    VALIDATION,
    SplitSettings,
    debug_subset,
    holdout_split,
)
from labellens.operators.subwords import SubwordEncoder, encode_text, with_label_vector
from labellens.plans.comparison import build_result_tables
from labellens.plans.evaluation import compute_outcomes_and_auc
from labellens.plans.training import split_examples
from labellens.runtime import cached, checkpointed, run_concurrently
from labellens.sources.models import save_network
from labellens.sources.reports import write_reports
from labellens.sources.tables import write_table
from labellens.spec import DEFAULT_THRESHOLD, LabelSpec

SAVED_NETWORK = "saved_network"
FINETUNED_NETWORK = "finetuned_encoder"

# Texts of equal length are embedded together, so a batch should hold many of each length.
_EMBEDDING_BATCH_SIZE = 4096


def export_datasets(
    corpus: DataFrame,
    encoder: SubwordEncoder,
    output: str,
    spec: LabelSpec,
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Write and return the ``datasets`` table, partitioned by split, for any neural trainer.

    Rows contain the id, ``input_ids``, ``attention_mask`` and the ``labels`` vector, but no text.
    """
    examples = holdout_split(
        to_examples(drop_incomplete_rows(corpus, spec), spec), split
    )
    encoded = encode_text(with_clean_text(examples.drop("inner_split")), encoder)
    return write_table(with_label_vector(encoded, spec), output, "datasets", ["split"])


def export_embeddings(
    corpus: DataFrame,
    encoder: SubwordEncoder,
    model: AttentionEncoder,
    output: str,
    spec: LabelSpec,
) -> DataFrame:
    """Write and return the ``embeddings`` table: each complete row's id and frozen embedding."""
    comments = with_clean_text(
        select_comments(drop_incomplete_rows(corpus, spec), spec)
    )
    model_outputs = batch_infer(
        comments, encoder, model.predictor, _EMBEDDING_BATCH_SIZE
    )
    vectors = model_outputs.select(
        "id", *columns(embedding="cast(logits AS array<float>)")
    )
    return write_table(vectors, output, "embeddings")


def score_with_network(
    examples: DataFrame,
    encoder: SubwordEncoder,
    network: PooledNetwork,
    name: str,
    spec: LabelSpec,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Clean the example texts and score them with a neural model."""
    model_outputs = batch_infer(with_clean_text(examples), encoder, network.predictor)
    return expand_logits(model_outputs, spec, threshold).select(
        *columns(model=literal(name)), "*"
    )


def _write_results(
    predictions_df: DataFrame, output: str, spec: LabelSpec, debug: bool
) -> tuple[DataFrame, DataFrame]:
    """Write the predictions and the four result files; return the outcome counts and AUCs.

    In debug mode, file names are prefixed so they never overwrite those of a final run, and each
    row is tagged with a ``run_mode`` column.
    """

    def write(reports: dict[str, DataFrame]) -> None:
        if debug:
            run_mode_cols = columns(run_mode=literal(DEBUG))
            reports = {
                f"{DEBUG}_{name}": df.select(*run_mode_cols, "*")
                for name, df in reports.items()
            }
        write_reports(reports, output)

    with cached(predictions_df) as scored:
        (outcomes, auc), _ = run_concurrently(
            scored.sparkSession,
            lambda: compute_outcomes_and_auc(scored, spec, score="logit"),
            lambda: write(
                {
                    f"{NEURAL_SOURCE}_predictions": select_prediction_columns(
                        scored, spec
                    )
                }
            ),
        )
    write(build_result_tables(outcomes, auc, NEURAL_SOURCE, spec))
    return outcomes, auc


def _compute_overall_metrics(
    outcomes: DataFrame, auc: DataFrame, spec: LabelSpec
) -> DataFrame:
    overall = comparison.overall_with_auc(outcomes, auc, spec)
    return overall.select("model", "comment_count", *comparison.OVERALL_METRICS)


def run_neural_evaluation(
    model_outputs: DataFrame,
    corpus: DataFrame,
    output: str,
    spec: LabelSpec,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Evaluate raw model outputs against the corpus, write results and return overall metrics."""
    spec.require_parent()
    examples = to_examples(validate_corpus(corpus, spec), spec)
    aligned = align_predictions(model_outputs, examples, spec, threshold)
    return _compute_overall_metrics(
        *_write_results(aligned, output, spec, debug=False), spec
    )


def run_neural_smoke(
    corpus: DataFrame,
    encoder: SubwordEncoder,
    network: PooledNetwork,
    output: str,
    spec: LabelSpec,
    split: SplitSettings = SplitSettings(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Smoke-test a saved network on a small validation sample and return its per-label metrics."""
    spec.require_parent()
    sizes = {VALIDATION: DEBUG_SIZES[VALIDATION]}
    sample = debug_subset(split_examples(corpus, spec, split), spec, sizes, split.seed)
    scored = score_with_network(
        sample, encoder, network, SAVED_NETWORK, spec, threshold
    )
    outcomes, _ = _write_results(scored, output, spec, debug=True)
    per_label = metrics.label_precision_recall_f1(outcomes, spec, by=())
    return per_label.select("label", "comment_count", *metrics.METRIC_AND_COUNT_COLUMNS)


def run_neural_finetune(
    corpus: DataFrame,
    encoder: SubwordEncoder,
    embeddings: np.ndarray,
    output: str,
    spec: LabelSpec,
    settings: FinetuneSettings = FinetuneSettings(),
    split: SplitSettings = SplitSettings(),
    name: str = FINETUNED_NETWORK,
    debug: bool = False,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Fine-tune a pretrained encoder, save it, and write and return its validation results.

    Args:
        name: Model name to use in the results.
        debug: Train for one epoch on a small sample to smoke-test the job.
        threshold: Minimum probability at which a label is predicted.
    """
    spec.require_parent()
    examples = split_examples(corpus, spec, split)
    if debug:
        examples = checkpointed(debug_subset(examples, spec, seed=split.seed))
        settings = replace(settings, epochs=1)
    train = with_clean_text(examples.filter(SPLIT_FILTERS[TRAIN]))
    network = finetune(train, encoder, embeddings, spec, settings)
    folder = f"{output}/models/{f'{DEBUG}_' if debug else ''}{name}"
    held_out = examples.filter(SPLIT_FILTERS[VALIDATION])
    scored = score_with_network(held_out, encoder, network, name, spec, threshold)
    outcomes_and_auc, _ = run_concurrently(
        corpus.sparkSession,
        lambda: _write_results(scored, output, spec, debug),
        lambda: save_network(corpus.sparkSession, encoder, network, folder),
    )
    return _compute_overall_metrics(*outcomes_and_auc, spec)
