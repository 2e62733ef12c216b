"""Toxicity scoring by the likelihood ratio of Kneser-Ney models of toxic and ordinary text.

Two independently trained models would differ mostly in rare words that only one happened to see,
so both start from the same pooled counts. Each class scales an n-gram's count by its document
frequency in that class relative to the average, weighted by the evidence for that difference.
A rare n-gram instead inherits the scale factor of the lower-order n-gram that it backs off to, and
a rare word keeps its pooled count in both models.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, ln

from labellens.llm.frames import draw_stratified_sample, deduplicate_texts_by_id
from labellens.llm.kneser_ney import CountScaler, fit_kneser_ney
from labellens.llm.words import plain_words
from labellens.runtime import checkpointed
from labellens.sources.workspace import workspace

# Compress log ratios beyond this many nats per token, so outliers cannot flatten the Platt sigmoid.
_RATIO_SCALE = 0.02
_NEWTON_STEPS = 50
_RIDGE = 1e-3


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxic and ordinary language models.

    Attributes:
        order: maximum n-gram length.
        max_training_bytes: approximate limit on the training text per class.
        evidence: log-likelihood gain at which an n-gram's own scale factor and that of its suffix
            are weighted equally.
    """

    order: int = 2
    max_training_bytes: int = 8_000_000
    evidence: float = 9.0


def _build_class_scalers(grams: DataFrame, evidence: float) -> dict[str, CountScaler]:
    """Build each class's scaler for the pooled counts, based on document frequencies."""
    unigram_totals = (
        grams.filter("length = 1").agg(F.sum("positives"), F.sum("texts")).first()
    )
    toxic_prior = ((unigram_totals[0] or 0) + 1) / ((unigram_totals[1] or 0) + 2)
    doc_freq = col("texts")
    toxic_freq = col("positives")
    class_stats = {
        "toxic": (toxic_freq, toxic_prior),
        "ordinary": (doc_freq - toxic_freq, 1 - toxic_prior),
    }
    gains = (
        coalesce(n * ln(n / (prior * doc_freq)), lit(0))
        for n, prior in class_stats.values()
    )
    confidence = 1 / (1 + exp(evidence - sum(gains)))

    def compute_scale_factor(
        class_freq: Column, prior: float, backoff_factor: Column
    ) -> Column:
        return backoff_factor + confidence * (
            (class_freq + prior) / (prior * (doc_freq + 1)) - backoff_factor
        )

    return {
        name: partial(compute_scale_factor, *stats)
        for name, stats in class_stats.items()
    }


def _fit_platt_scaling(labelled_df: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on a ``(margin, label)`` histogram and return the slope and intercept."""
    bins = labelled_df.groupBy(F.round("margin", 2), "label").count().collect()
    margins, labels, counts = np.array(sorted(bins), float).reshape(-1, 3).T
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    if not positives or not negatives:
        return 0.0, float(np.log((positives + 1) / (negatives + 1)))
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (counts * (predicted - targets)) + _RIDGE * coefficients
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return each ``doc_id`` with a ``score`` from 0 to 1 and both mean per-token log-likelihoods.

    The score depends only on the words of the text, ignoring case and punctuation. It estimates the
    probability of label 1 from the difference between ``toxic_log_likelihood`` and
    ``ordinary_log_likelihood``, calibrated by Platt scaling on all labelled documents.

    A null text is scored as an empty string. Null labels are ignored, and a document with
    conflicting labels counts as toxic. If either class is missing, every score is the smoothed
    fraction of toxic labels. Rows with a null ID are dropped, duplicate IDs are deduplicated by
    keeping the maximum text, and other columns are ignored.

    Args:
        labels: training labels, with columns ``doc_id`` and ``toxic`` (0 or 1).
    """
    docs = deduplicate_texts_by_id(docs)
    doc_labels_df = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    with workspace(docs.sparkSession) as ws:
        sample_df, _ = draw_stratified_sample(
            docs, doc_labels_df, settings.max_training_bytes, ws
        )
        build_scalers = partial(_build_class_scalers, evidence=settings.evidence)
        model = fit_kneser_ney(
            sample_df, plain_words, settings.order, ws, build_scalers
        )
        scored_df = ws.store(
            model.score(docs).selectExpr(
                "doc_id",
                "toxic / n_tokens AS toxic_log_likelihood",
                "ordinary / n_tokens AS ordinary_log_likelihood",
                f"asinh((toxic - ordinary) / n_tokens / {_RATIO_SCALE}) AS margin",
            )
        )
        slope, intercept = _fit_platt_scaling(scored_df.join(doc_labels_df, "doc_id"))
        score = 1 / (1 + exp(-(slope * col("margin") + intercept)))
        likelihood_cols = "toxic_log_likelihood", "ordinary_log_likelihood"
        return checkpointed(
            scored_df.select("doc_id", score.alias("score"), *likelihood_cols)
        )
