"""Select term and solver hyperparameters on the tuning split to avoid validation leakage."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from labellens.functions.expressions import any_of, columns, literal
from labellens.functions.labels import count_labels, is_true, row_confusion
from labellens.functions.numeric import f1
from labellens.operators.features import Tfidf
from labellens.operators.logistic import SolverSettings, fit_classifiers
from labellens.operators.predictions import union_model_scores
from labellens.operators.relational import aggregate_to_rows
from labellens.operators.splits import (
    SPLIT_FILTERS,
    INNER_TRAIN,
    TUNE,
    VALIDATION,
    SplitSettings,
)
from labellens.operators.vocabulary import TermSettings
from labellens.plans.training import fit_features, split_examples
from labellens.runtime import checkpointed, run_concurrently
from labellens.sources.models import load_text_model, save_text_model
from labellens.sources.reports import write_reports
from labellens.spec import BASELINE, LabelSpec


@dataclass(frozen=True)
class Candidate:
    """A hyperparameter configuration for a linear model. ``name`` is also its folder name."""

    name: str
    terms: TermSettings = TermSettings()
    solver: SolverSettings = SolverSettings()

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^\W_][\w.-]*", self.name):
            raise ValueError(f"Not a plain name for a candidate: {self.name!r}")


DEFAULT_CANDIDATES = (
    Candidate(BASELINE),
    Candidate("unigram", TermSettings(ngram_range=(1, 1), max_df=0.5)),
    Candidate("cased_trigram", TermSettings(ngram_range=(1, 3), lowercase=False)),
    Candidate("weak_penalty", solver=SolverSettings(c=4.0)),
)


def _confusion_counts_by_split(
    scored: DataFrame, vocabulary_size: int, spec: LabelSpec
) -> DataFrame:
    """Compute confusion counts and micro F1 across labels for the tuning and validation splits."""
    tp, fp, fn = row_confusion(spec.labels)
    count_exprs = {
        "comment_count": "1",
        "support": count_labels(is_true, spec.labels),
        "true_positive": tp,
        "false_positive": fp,
        "false_negative": fn,
    }
    split_aggregations = [
        {"split": literal(split), "vocabulary_size": f"{vocabulary_size}L"}
        | {
            name: f"coalesce(sum(if({SPLIT_FILTERS[split]}, {name}, 0)), 0)"
            for name in count_exprs
        }
        for split in (TUNE, VALIDATION)
    ]
    per_row = scored.select("split", "inner_split", *columns(**count_exprs))
    return aggregate_to_rows(per_row, split_aggregations).select(
        "*", *columns(micro_f1=f1())
    )


def _evaluate_candidate(
    candidate: Candidate,
    tfidf: Tfidf,
    examples: DataFrame,
    output: str,
    spec: LabelSpec,
) -> DataFrame:
    """Train and save a candidate, then reload the model and compute its confusion counts."""
    spark = examples.sparkSession
    folder = f"{output}/models/{candidate.name}"
    train = examples.filter(SPLIT_FILTERS[INNER_TRAIN])
    (model,) = fit_classifiers(train, tfidf, spec, settings=candidate.solver)
    save_text_model(
        spark, tfidf, replace(model, strict=True), candidate.solver, folder, spec
    )
    held_out = examples.filter(any_of([SPLIT_FILTERS[TUNE], SPLIT_FILTERS[VALIDATION]]))
    scored = load_text_model(spark, folder, spec).score(held_out)
    return checkpointed(_confusion_counts_by_split(scored, tfidf.width, spec))


def run_model_selection(
    corpus: DataFrame,
    candidates: Sequence[Candidate],
    output: str,
    spec: LabelSpec,
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Fit each candidate on the inner training split, and write and return ``model_selection``.

    The report has one row per candidate and split (tuning and validation). ``is_selected`` marks
    the candidate with the best tuning micro F1; ties go to the first candidate. Each model is saved
    to ``models/<name>`` with its settings. Candidates with equal term settings share a vocabulary.

    Raises:
        ValueError: If ``candidates`` is empty or has duplicate names, or the corpus is invalid.
    """
    spark = corpus.sparkSession
    names = [candidate.name for candidate in candidates]
    if not 0 < len(names) == len(set(names)):
        raise ValueError(f"Candidates with different names are needed, not {names}")
    examples = split_examples(corpus, spec, split)
    term_settings = list(dict.fromkeys(candidate.terms for candidate in candidates))
    fit_tasks = (
        partial(fit_features, examples, [INNER_TRAIN], settings)
        for settings in term_settings
    )
    features = {
        settings: fitted[INNER_TRAIN]
        for settings, fitted in zip(term_settings, run_concurrently(spark, *fit_tasks))
    }
    trials = (
        partial(
            _evaluate_candidate,
            candidate,
            features[candidate.terms],
            examples,
            output,
            spec,
        )
        for candidate in candidates
    )
    metrics_df = union_model_scores(
        dict(zip(names, run_concurrently(spark, *trials))), "candidate"
    ).coalesce(1)
    tuning_f1 = {
        row.candidate: row.micro_f1 for row in metrics_df.collect() if row.split == TUNE
    }
    comparison = metrics_df.withColumn(
        "is_selected", col("candidate") == max(names, key=tuning_f1.get)
    )
    write_reports({"model_selection": comparison}, output)
    return comparison
