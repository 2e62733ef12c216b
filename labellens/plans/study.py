"""Run a study end to end, from a raw corpus to the final comparison with a previous neural run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labellens.functions.expressions import columns, literal
from labellens.operators import results
from labellens.operators.metrics import ensure_groups
from labellens.operators.results import KINDS, NEURAL_SOURCE
from labellens.plans import evaluation
from labellens.plans.baseline import write_baseline_reports
from labellens.plans.comparison import compare_study_folder
from labellens.plans.mitigation import build_mitigation_reports
from labellens.plans.profile import run_corpus_profile
from labellens.plans.training import (
    TrainingSettings,
    split_examples,
    train_with_imbalance_mitigation,
)
from labellens.runtime import cached, checkpointed, run_concurrently
from labellens.sources.reports import write_reports
from labellens.spec import BASELINE, LINEAR_MODELS, NEURAL, LabelSpec


def _build_neural_result_tables(
    neural_results: DataFrame, model: str, spec: LabelSpec
) -> dict[str, DataFrame]:
    """Build the four result tables from a model's latest final results across all studies."""
    model_results = results.prepare_neural_results(neural_results).filter(
        f"model = {literal(model)}"
    )
    latest_results = checkpointed(
        results.deduplicate_results(
            model_results.withColumn("study_id", *columns(one="0L"))
        )
    )
    kind_counts = latest_results.agg(
        *columns(**{kind: f"count_if(kind = '{kind}')" for kind in KINDS})
    ).first()
    if missing_files := [
        f"{NEURAL_SOURCE}_{kind}" for kind in KINDS if not kind_counts[kind]
    ]:
        raise FileNotFoundError(
            f"Final results of {model} are absent: {', '.join(missing_files)}"
        )
    return {
        f"{NEURAL_SOURCE}_{kind}": results.final_table(latest_results, kind, spec).drop(
            "study_id"
        )
        for kind in KINDS
    }


def run_full_study(
    corpus: DataFrame,
    neural_results: DataFrame,
    output: str,
    spec: LabelSpec,
    settings: TrainingSettings = TrainingSettings(),
    neural_model: str = NEURAL,
) -> DataFrame:
    """Run profiling, training, evaluation, error analysis and comparison; return overall metrics.

    The three linear models score the validation set once, and the reports reuse those scores.
    The neural stage is not rerun.

    Args:
        neural_results: Result rows from previous neural runs.
        neural_model: Name of the model in ``neural_results`` to compare against.

    Raises:
        ValueError: If the corpus is invalid or there is no parent label. Raised before training.
        FileNotFoundError: If any kind of neural result is missing. Raised before training.
    """
    spec.require_parent()
    spark = corpus.sparkSession
    examples = split_examples(corpus, spec, settings.split)
    neural_tables = _build_neural_result_tables(neural_results, neural_model, spec)
    trained, profile, _ = run_concurrently(
        spark,
        lambda: train_with_imbalance_mitigation(examples, spec, settings),
        lambda: run_corpus_profile(corpus, output, spec),
        lambda: write_reports(neural_tables, output),
    )
    with cached(trained.score_validation()) as scored:
        outcomes, auc = evaluation.compute_outcomes_and_auc(scored, spec, pooled=True)
        outcomes = ensure_groups(outcomes, "model", list(trained.models))
        baseline_scored, baseline_outcomes, baseline_auc = (
            table.filter(f"model = {literal(BASELINE)}")
            for table in (scored, outcomes, auc)
        )
        reports = {
            **build_mitigation_reports(trained, outcomes, auc),
            **evaluation.build_extended_reports(baseline_outcomes, baseline_auc, spec),
            **evaluation.build_error_reports(baseline_outcomes, spec),
            **evaluation.build_example_reports(baseline_scored, spec),
        }
        run_concurrently(
            spark,
            lambda: write_reports(reports, output),
            lambda: write_baseline_reports(
                baseline_scored, baseline_outcomes, profile.size, output, spec
            ),
            lambda: trained.save(output),
        )
    return compare_study_folder(
        spark, output, output, spec, [*LINEAR_MODELS, neural_model]
    )
