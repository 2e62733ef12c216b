"""Perplexity-based quality filter using a language model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, greatest, lit, when

from labellens.llm.frames import draw_stratified_sample, deduplicate_by_id
from labellens.llm.kneser_ney import fit_kneser_ney
from labellens.llm.words import spaced_words
from labellens.operators.relational import broadcast_join_if_small
from labellens.runtime import checkpointed
from labellens.sources.workspace import workspace

# Log perplexities are rounded up into bins, so an exact quantile needs only bounded state per task.
_BINS_PER_NAT = 1000


@dataclass(frozen=True)
class QualitySettings:
    """Settings for model training and perplexity threshold calibration.

    Attributes:
        order: the maximum n-gram length.
        max_training_bytes: the approximate size limit of the training sample. At most half of the
            trusted text is used, because thresholds must be calibrated on held-out text.
        quantile: the fraction of each language's held-out trusted documents that must pass.
        min_documents: a language with fewer held-out documents gets a threshold no stricter than
            the one pooled across all languages.
    """

    order: int = 3
    max_training_bytes: int = 10_000_000
    quantile: float = 0.99
    min_documents: int = 100


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Score each document by perplexity and flag whether it passes the quality filter.

    A Kneser-Ney model is trained on a sample of the trusted documents and scores each text in full.
    Tokens retain case and punctuation, which are strong signals of low quality. A document is kept
    if its perplexity is at most its language's threshold: a quantile over the held-out trusted
    documents in that language. Clean text therefore passes regardless of how noisy the corpus is.

    Null and empty texts are not kept. Identical texts in the same language get the same result. A
    null language is treated as the empty string. Without trusted documents, the threshold is null
    and all texts with words are kept. Rows with a null id are ignored, duplicate ids are
    deduplicated by keeping the greatest text, and other columns are ignored.

    Args:
        trusted_ids: the ``doc_id`` of documents known to be high quality.

    Returns:
        One row per document with ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold``
        and ``kept``.
    """
    docs = deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text", "lang")
    )
    texts = docs.drop("lang")
    labels = trusted_ids.selectExpr("doc_id", "1 AS label").distinct()
    with workspace(docs.sparkSession) as work:
        train_sample, held_out = draw_stratified_sample(
            texts, labels, settings.max_training_bytes, work, max_share=0.5
        )
        model = fit_kneser_ney(train_sample, spaced_words, settings.order, work)
        scored = model.score(texts).join(docs.drop("text"), "doc_id")
        scored = work.store(
            scored.selectExpr(
                "doc_id",
                "lang",
                "n_tokens - 1 AS n_words",
                "exp(-log_probability / n_tokens) AS perplexity",
                "coalesce(lang, '') AS language",
                f"ceil(-log_probability / n_tokens * {_BINS_PER_NAT}) AS bin",
            )
        )
        calibration = scored.filter("n_words > 0").join(held_out, "doc_id")
        quantile_sql = (
            f"percentile_disc({settings.quantile}D) WITHIN GROUP (ORDER BY bin)"
        )
        agg_exprs = count("*").alias("documents"), expr(quantile_sql).alias("last_bin")
        thresholds = work.store(calibration.rollup("language").agg(*agg_exprs))
        pooled_max_bin = (
            thresholds.filter("language IS NULL").agg(F.max("last_bin")).first()[0]
        )
        max_bin = when(col("documents") >= settings.min_documents, col("last_bin"))
        max_bin = max_bin.otherwise(greatest("last_bin", lit(pooled_max_bin)))
        is_kept = expr("n_words > 0") & (max_bin.isNull() | (col("bin") <= max_bin))
        classified = broadcast_join_if_small(
            scored, thresholds, ["language"], "left"
        ).select(
            *("doc_id", "lang", "n_words", "perplexity"),
            exp(max_bin / _BINS_PER_NAT).alias("threshold"),
            is_kept.alias("kept"),
        )
        return checkpointed(classified)
