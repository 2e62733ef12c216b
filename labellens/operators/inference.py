"""Run a neural text model over a table, in batches on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from labellens.functions.sparse import to_list_array
from labellens.operators.subwords import SubwordEncoder

# Maps the input_ids and attention_mask matrices of a batch to one row of logits per text.
PredictFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PooledNetwork(NamedTuple):
    """A small text model: the mean of the token embeddings, a ReLU layer, and a logit per label.

    Embeddings are in the order of the encoder's tokens; weights have one row per unit.
    """

    embeddings: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def activations(
        self, places: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """The pooled input, hidden values and logits of texts whose tokens lie end to end."""
        starts = np.cumsum(lengths) - lengths
        pooled = (
            np.add.reduceat(self.embeddings.take(places, axis=0), starts)
            / lengths[:, None]
        )
        # Unlike a BLAS product, einsum gives a row the same bits whatever batch it is in.
        hidden = np.einsum("ri,ui->ru", pooled, self.hidden_weights) + self.hidden_bias
        hidden = np.maximum(hidden, 0)
        logits = np.einsum("ri,ui->ru", hidden, self.output_weights) + self.output_bias
        return pooled, hidden, logits

    def predictor(self, encoder: SubwordEncoder) -> PredictFn:
        """This network as a function of padded ids and masks."""

        def predict(input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
            places = np.searchsorted(encoder.token_ids, input_ids[attention_mask == 1])
            return self.activations(places, attention_mask.sum(axis=1))[-1]

        return predict


def batch_infer(
    examples: DataFrame,
    encoder: SubwordEncoder,
    load_model: Callable[[SubwordEncoder], PredictFn],
    batch_size: int = 256,
) -> DataFrame:
    """Add the ``logits`` that a model gives each clean ``comment_text``. Nothing is shuffled.

    Args:
        load_model: Called once per task, so it can open a model of any size or runtime there.
            ``PooledNetwork.predictor`` is one such function.
    """

    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        predict = load_model(encoder)
        for sequences in map(encode, batches):
            logits = [
                predict(*encoder.padded(sequences.slice(start, batch_size)))
                for start in range(0, len(sequences), batch_size)
            ]
            yield to_list_array(np.concatenate(logits, dtype=np.float64))

    return examples.withColumn(
        "logits", arrow_udf(infer, "array<double>")("comment_text")
    )
