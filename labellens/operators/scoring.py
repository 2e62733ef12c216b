"""Score rows with linear models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, explode_outer

from labellens.functions.expressions import columns, literal, explode_records
from labellens.functions.numeric import sigmoid
from labellens.functions.sparse import in_short_spans, to_list_array
from labellens.functions.text import digest
from labellens.operators.features import Featuriser, Tfidf
from labellens.operators.relational import join_skewed
from labellens.operators.vocabulary import TermSettings, with_terms
from labellens.runtime import checkpointed
from labellens.spec import DEFAULT_THRESHOLD, LabelSpec

INTERCEPT_TERM = "<intercept>"


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Per-label linear classifiers and their decision thresholds.

    Attributes:
        coefficients: One row per label and one column per feature.
        intercepts: One per label; infinite for a label that was constant in training.
        thresholds: One per label, or a single value shared by all labels.
        strict: Compare probabilities to the threshold with ``>`` instead of ``>=``.
    """

    coefficients: np.ndarray
    intercepts: np.ndarray
    thresholds: Sequence[float] | float = DEFAULT_THRESHOLD
    strict: bool = False

    def label_thresholds(self) -> list[float]:
        """Return one threshold per label."""
        return (
            np.broadcast_to(self.thresholds, len(self.intercepts))
            .astype(float)
            .tolist()
        )


def _prediction_exprs(
    model: LinearModel, spec: LabelSpec, dot_products: Sequence[str]
) -> dict[str, str]:
    """Return SQL for ``prob_<label>`` and ``pred_<label>`` from each label's dot product."""
    exprs = {}
    label_params = zip(
        spec.labels, dot_products, model.intercepts.tolist(), model.label_thresholds()
    )
    for label, dot_product, intercept, threshold in label_params:
        probability = sigmoid(f"{dot_product} + {literal(intercept)}")
        comparison_op = ">" if model.strict else ">="
        exprs[f"prob_{label}"] = probability
        exprs[f"pred_{label}"] = (
            f"int({probability} {comparison_op} {literal(threshold)})"
        )
    return exprs


def score(
    examples_df: DataFrame,
    featuriser: Featuriser,
    models: Mapping[str, LinearModel],
    spec: LabelSpec,
) -> DataFrame:
    """Return one row per example and ``model``, with ``prob_<label>`` and ``pred_<label>``.

    The models share their features, so each row is vectorised only once. No shuffle is needed.
    """
    coefficients = np.concatenate([model.coefficients for model in models.values()])

    @in_short_spans
    def compute_dot_products(batch: pa.Array) -> pa.Array:
        vectors = featuriser.vectors(batch)
        return to_list_array(
            np.column_stack([vectors.times(weights) for weights in coefficients])
        )

    dot_products_col = arrow_udf(compute_dot_products, "array<double>")(
        featuriser.column
    ).alias("_products")
    indices_by_model = np.arange(len(coefficients)).reshape(len(models), -1)
    exploded_predictions = explode_records(
        {
            "model": literal(name),
            **_prediction_exprs(model, spec, [f"_products[{i}]" for i in indices]),
        }
        for (name, model), indices in zip(models.items(), indices_by_model)
    )
    dot_products_df = featuriser.prepare(examples_df).select(
        *examples_df.columns, dot_products_col
    )
    return dot_products_df.select(*examples_df.columns, exploded_predictions)


def score_by_join(
    examples_df: DataFrame,
    terms_df: DataFrame,
    model: LinearModel,
    spec: LabelSpec,
    settings: TermSettings = TermSettings(),
) -> DataFrame:
    """Add ``prob_<label>`` and ``pred_<label>`` when the vocabulary is too large to broadcast.

    Each distinct text is scored once, by joining its term counts with ``terms_df``, a table of
    ``(term, idf, weight_<label>)``. Only the intercepts and thresholds of ``model`` are used.
    """
    keyed_df = examples_df.select("*", *columns(_text_key=digest("comment_text")))
    texts_df = with_terms(
        keyed_df.select("_text_key", "comment_text").distinct(), settings
    )
    occurrences_df = texts_df.select("_text_key", explode_outer("terms").alias("term"))
    term_counts_df = checkpointed(occurrences_df.groupBy("_text_key", "term").count())
    dot_products = {
        f"_product_{label}": f"sum(count * idf * weight_{label}) / sqrt(sum(pow(count * idf, 2)))"
        for label in spec.labels
    }
    dot_products_df = (
        join_skewed(term_counts_df, terms_df, ["term"])
        .groupBy("_text_key")
        .agg(*columns(**dot_products))
    )
    prediction_exprs = _prediction_exprs(
        model, spec, [f"coalesce({name}, 0D)" for name in dot_products]
    )
    joined_df = join_skewed(keyed_df, dot_products_df, ["_text_key"], "left")
    return joined_df.select(*examples_df.columns, *columns(**prediction_exprs))


def term_weights(
    spark: SparkSession, tfidf: Tfidf, model: LinearModel, spec: LabelSpec
) -> DataFrame:
    """Return a text model's vocabulary as a table of ``(term, idf, weight_<label>)``."""
    weights = dict(zip(spec.per_label("weight"), model.coefficients))
    return spark.createDataFrame(
        pa.table({"term": tfidf.terms, "idf": tfidf.idf, **weights})
    )


def coefficient_table(
    spark: SparkSession, tfidf: Tfidf, model: LinearModel, spec: LabelSpec
) -> DataFrame:
    """Return ``(label, term, coefficient)`` rows, with intercepts (null for constant labels)."""
    intercepts = np.where(np.isfinite(model.intercepts), model.intercepts, np.nan)
    weight_matrix = np.column_stack([model.coefficients, intercepts])
    terms = pa.concat_arrays(
        [tfidf.terms, pa.array([INTERCEPT_TERM], tfidf.terms.type)]
    )
    weights = [pa.array(row, from_pandas=True) for row in weight_matrix]
    wide_table = pa.table([terms, *weights], names=["term", *spec.per_label("weight")])
    return spark.createDataFrame(wide_table).select(
        explode_records(
            {"label": literal(label), "term": "term", "coefficient": f"weight_{label}"}
            for label in spec.labels
        )
    )


def explode_predicted_labels(
    predictions_df: DataFrame, thresholds: Sequence[float], spec: LabelSpec
) -> DataFrame:
    """Return one row per input row and predicted label, with its probability and threshold."""
    exploded_labels = explode_records(
        {
            "label": literal(label),
            "probability": f"prob_{label}",
            "threshold": literal(threshold),
            "is_raised": f"pred_{label} = 1",
        }
        for label, threshold in zip(spec.labels, thresholds)
    )
    return (
        predictions_df.select("id", exploded_labels)
        .where("is_raised")
        .drop("is_raised")
    )
