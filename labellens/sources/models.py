"""Save and load models as plain tables.

A linear text model consists of ``saved_terms (term, idf, weight_<label>)`` and ``saved_labels
(label, intercept, threshold)``. A neural model consists of ``subword_vocab (token_id, token,
embedding)`` and ``network_layers (layer, unit, weights, bias)``. The single-row ``saved_settings``
or ``network_settings`` table holds the preprocessing settings; defaults apply if it is missing.
A table's size is checked before it is loaded into memory.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial
from itertools import starmap
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from labellens.functions.expressions import total
from labellens.functions.sparse import to_list_array, to_matrix
from labellens.operators.attention import AttentionEncoder
from labellens.operators.features import Tfidf
from labellens.operators.inference import PooledNetwork
from labellens.operators.logistic import SolverSettings
from labellens.operators.scoring import LinearModel, score, score_by_join, term_weights
from labellens.operators.subwords import MAX_LENGTH, SubwordEncoder
from labellens.operators.vocabulary import TermSettings
from labellens.runtime import run_concurrently
from labellens.sources.files import exists
from labellens.sources.tables import read_table, table_path, write_table
from labellens.spec import LabelSpec

# Default size limit for a model table that is loaded into memory and sent to the executors.
MAX_MODEL_BYTES = 100_000_000

TERMS_TABLE = "saved_terms"
LABELS_TABLE = "saved_labels"
SETTINGS_TABLE = "saved_settings"
VOCABULARY_TABLE = "subword_vocab"
LAYERS_TABLE = "network_layers"
NETWORK_SETTINGS_TABLE = "network_settings"
ATTENTION_TABLE = "encoder_layers"


def _load_within_limit(df: DataFrame, max_bytes: int) -> pa.Table | None:
    """Collect ``df`` to Arrow, or return ``None`` if its estimated size exceeds ``max_bytes``."""

    def estimate_size_sql(name: str, dtype: str) -> str:
        if dtype.startswith("array"):
            return f"8L * greatest(array_size(`{name}`), 1)"
        return f"greatest(octet_length(`{name}`), 8L)" if dtype == "string" else "8L"

    (estimated_bytes,) = df.selectExpr(
        f"sum({total(starmap(estimate_size_sql, df.dtypes))})"
    ).first()
    return (
        df.toArrow().combine_chunks() if (estimated_bytes or 0) <= max_bytes else None
    )


def _load_model_table(
    spark: SparkSession, folder: str, name: str, max_bytes: int = MAX_MODEL_BYTES
) -> pa.Table:
    table = _load_within_limit(read_table(spark, folder, name), max_bytes)
    if table is None:
        raise ValueError(f"{name} is larger than the limit of {max_bytes:,} bytes")
    return table


def _load_settings(spark: SparkSession, folder: str, name: str) -> dict[str, Any]:
    if not exists(spark, table_path(folder, name)):
        return {}
    return read_table(spark, folder, name).first().asDict(recursive=True)


def _save_model_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, pa.Table | DataFrame]
) -> None:
    def save_table(name: str, table: pa.Table | DataFrame) -> None:
        df = table if isinstance(table, DataFrame) else spark.createDataFrame(table)
        write_table(df.coalesce(1), folder, name)

    run_concurrently(
        spark, *(partial(save_table, name, table) for name, table in tables.items())
    )


def _to_float_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return to_matrix(list_column.combine_chunks(), len(list_column[0])).astype(
        np.float64
    )


@dataclass(frozen=True, eq=False)
class SavedTextModel:
    """A linear text model loaded from its tables.

    Attributes:
        terms: The table of terms and weights.
        tfidf: The TF-IDF vocabulary, or ``None`` if it is too large to load. In that case
            ``linear`` has no coefficients, and scoring joins with ``terms`` instead.
    """

    terms: DataFrame
    tfidf: Tfidf | None
    linear: LinearModel
    spec: LabelSpec
    settings: TermSettings

    def score(self, comments: DataFrame) -> DataFrame:
        """Score rows with non-null ``comment_text``, adding ``prob_`` and ``pred_<label>``."""
        texts = comments.where("comment_text IS NOT NULL")
        if self.tfidf is None:
            return score_by_join(
                texts, self.terms, self.linear, self.spec, self.settings
            )
        return score(texts, self.tfidf, {"saved": self.linear}, self.spec).drop("model")


def load_text_model(
    spark: SparkSession, folder: str, spec: LabelSpec, max_bytes: int = MAX_MODEL_BYTES
) -> SavedTextModel:
    """Load a linear text model, using join-based scoring if its terms exceed ``max_bytes``."""
    saved_settings = _load_settings(spark, folder, SETTINGS_TABLE).get(
        "terms", asdict(TermSettings())
    )
    settings = TermSettings(
        **saved_settings | {"ngram_range": tuple(saved_settings["ngram_range"])}
    )
    params_by_label = {
        row["label"]: row
        for row in _load_model_table(spark, folder, LABELS_TABLE).to_pylist()
    }
    if missing_labels := [
        label for label in spec.labels if label not in params_by_label
    ]:
        raise ValueError(
            f"The saved model lacks the labels {', '.join(missing_labels)}"
        )
    terms = read_table(spark, folder, TERMS_TABLE).select(
        "term", "idf", *spec.per_label("weight")
    )
    tfidf = None
    coefficients = np.empty((len(spec.labels), 0))
    if (terms_table := _load_within_limit(terms, max_bytes)) is not None:
        tfidf = Tfidf(
            terms_table["term"].combine_chunks(),
            terms_table["idf"].to_numpy(),
            settings,
        )
        coefficients = np.array(
            [terms_table[name].to_numpy() for name in spec.per_label("weight")]
        )
    linear = LinearModel(
        coefficients,
        intercepts=np.array(
            [params_by_label[label]["intercept"] for label in spec.labels]
        ),
        thresholds=[params_by_label[label]["threshold"] for label in spec.labels],
    )
    return SavedTextModel(terms, tfidf, linear, spec, settings)


def save_text_model(
    spark: SparkSession,
    tfidf: Tfidf,
    model: LinearModel,
    solver: SolverSettings,
    folder: str,
    spec: LabelSpec,
) -> None:
    """Save a linear text model and its settings in the format that ``load_text_model`` reads."""
    settings = pa.Table.from_pylist(
        [{"terms": asdict(tfidf.settings), "solver": asdict(solver)}]
    )
    thresholds = np.array(model.label_thresholds())
    if model.strict:
        thresholds = np.nextafter(thresholds, np.inf)
    labels = pa.table(
        {"label": spec.labels, "intercept": model.intercepts, "threshold": thresholds}
    )
    terms = term_weights(spark, tfidf, model, spec)
    _save_model_tables(
        spark,
        folder,
        {TERMS_TABLE: terms, LABELS_TABLE: labels, SETTINGS_TABLE: settings},
    )


def load_encoder(
    spark: SparkSession,
    folder: str,
    max_length: int | None = None,
    max_bytes: int = MAX_MODEL_BYTES,
) -> tuple[SubwordEncoder, np.ndarray]:
    """Load a subword vocabulary and its pretrained embeddings.

    Args:
        max_length: The encoded sequence length. Defaults to the value saved with the model.
        max_bytes: The table size limit. Every task holds a copy, so a larger table raises
            ``ValueError``.
    """
    saved_settings = _load_settings(spark, folder, NETWORK_SETTINGS_TABLE)
    max_length = max_length or saved_settings.get("max_length", MAX_LENGTH)
    vocabulary = _load_model_table(spark, folder, VOCABULARY_TABLE, max_bytes).sort_by(
        "token_id"
    )
    encoder = SubwordEncoder(
        vocabulary["token"].to_pylist(), vocabulary["token_id"].to_numpy(), max_length
    )
    return encoder, _to_float_matrix(vocabulary["embedding"])


def load_network(
    spark: SparkSession,
    folder: str,
    max_length: int | None = None,
    max_bytes: int = MAX_MODEL_BYTES,
) -> tuple[SubwordEncoder, PooledNetwork]:
    """Load a neural model's encoder and network. See ``load_encoder`` for the arguments."""
    encoder, embeddings = load_encoder(spark, folder, max_length, max_bytes)
    units = _load_model_table(spark, folder, LAYERS_TABLE, max_bytes).sort_by("unit")
    params = [embeddings]
    for layer_number in (1, 2):
        layer = units.filter(pc.field("layer") == layer_number)
        params += [
            _to_float_matrix(layer["weights"]),
            layer["bias"].to_numpy().astype(np.float64),
        ]
    return encoder, PooledNetwork(*params)


def load_attention_encoder(
    spark: SparkSession,
    folder: str,
    max_length: int | None = None,
    max_bytes: int = MAX_MODEL_BYTES,
) -> tuple[SubwordEncoder, AttentionEncoder]:
    """Load a vocabulary and ``encoder_layers (block, layer, unit, weights, bias)``."""
    encoder, embeddings = load_encoder(spark, folder, max_length, max_bytes)
    units = (
        _load_model_table(spark, folder, ATTENTION_TABLE, max_bytes)
        .sort_by("unit")
        .to_pandas()
    )
    layers = {
        key: (
            np.stack(layer.weights).astype(np.float64),
            layer.bias.to_numpy(np.float64),
        )
        for key, layer in units.groupby(["block", "layer"])
    }
    if (max_positions := len(layers[0, "position"][0])) < encoder.max_length:
        raise ValueError(f"The encoder knows only {max_positions} positions")
    return encoder, AttentionEncoder(embeddings, layers)


def save_network(
    spark: SparkSession, encoder: SubwordEncoder, network: PooledNetwork, folder: str
) -> None:
    """Save a neural model in the format that ``load_network`` reads."""
    vocabulary = pa.table(
        {
            "token_id": encoder.token_ids,
            "token": encoder.tokens,
            "embedding": to_list_array(network.embeddings),
        }
    )
    dense_layers = [
        (network.hidden_weights, network.hidden_bias),
        (network.output_weights, network.output_bias),
    ]
    layers = pa.concat_tables(
        pa.table(
            {
                "layer": np.full(len(bias), layer_number, np.int32),
                "unit": np.arange(len(bias), dtype=np.int32),
                "weights": to_list_array(weights),
                "bias": bias,
            }
        )
        for layer_number, (weights, bias) in enumerate(dense_layers, 1)
    )
    settings = pa.table({"max_length": [encoder.max_length]})
    tables = {
        VOCABULARY_TABLE: vocabulary,
        LAYERS_TABLE: layers,
        NETWORK_SETTINGS_TABLE: settings,
    }
    _save_model_tables(spark, folder, tables)
