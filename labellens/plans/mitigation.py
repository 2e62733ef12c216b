"""Compare the baseline with two class imbalance mitigation strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labellens.functions.expressions import columns, format_literals, literal
from labellens.operators.metrics import (
    METRIC_AND_COUNT_COLUMNS,
    label_precision_recall_f1,
    ensure_groups,
)
from labellens.operators.results import LINEAR_SOURCE
from labellens.plans.comparison import build_result_tables
from labellens.plans.evaluation import compute_outcomes_and_auc
from labellens.plans.training import (
    TextModels,
    TrainingSettings,
    split_examples,
    train_with_imbalance_mitigation,
)
from labellens.runtime import cached, run_concurrently
from labellens.sources.reports import write_reports
from labellens.spec import LabelSpec


def build_mitigation_reports(
    trained: TextModels, outcomes: DataFrame, auc: DataFrame
) -> dict[str, DataFrame]:
    """Build the threshold report and the four model comparison tables, keyed by report name."""
    comparisons = build_result_tables(outcomes, auc, LINEAR_SOURCE, trained.spec)
    return {"threshold_report": trained.threshold_report, **comparisons}


def _applied_threshold_expr(trained: TextModels) -> str:
    """Build a SQL expression that looks up the threshold for a row's ``model`` and ``label``."""
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN array({format_literals(model.label_thresholds())})"
        for name, model in trained.models.items()
    )
    label_position = (
        f"int(array_position(array({format_literals(trained.spec.labels)}), label))"
    )
    return f"element_at(CASE model {when_clauses} END, {label_position})"


def run_imbalance_mitigation(
    corpus: DataFrame,
    output: str,
    spec: LabelSpec,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train and save the three models, and write reports comparing them on one validation set.

    Returns one row per model and label, with the threshold that was applied.
    """
    spec.require_parent()
    trained = train_with_imbalance_mitigation(
        split_examples(corpus, spec, settings.split), spec, settings
    )

    def evaluate() -> DataFrame:
        with cached(trained.score_validation().drop("id", "comment_text")) as scored:
            outcomes, auc = compute_outcomes_and_auc(scored, spec)
        outcomes = ensure_groups(outcomes, "model", list(trained.models))
        write_reports(build_mitigation_reports(trained, outcomes, auc), output)
        return outcomes

    outcomes, _ = run_concurrently(
        corpus.sparkSession, evaluate, lambda: trained.save(output)
    )
    return label_precision_recall_f1(outcomes, spec).select(
        "model",
        "label",
        *columns(threshold=_applied_threshold_expr(trained)),
        "support",
        *METRIC_AND_COUNT_COLUMNS,
    )
