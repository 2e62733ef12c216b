"""A frozen Transformer encoder (Vaswani et al. 2017) for use with ``batch_infer``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from labellens.operators.inference import PredictFn
from labellens.operators.subwords import SubwordEncoder

# Error function approximation from Abramowitz and Stegun, 7.1.26, accurate to 1.5e-7.
_ERF_SCALE = 0.3275911
_ERF_POLYNOMIAL = (
    1.061405429,
    -1.453152027,
    1.421413741,
    -0.284496736,
    0.254829592,
    0.0,
)

_NORM_EPSILON = 1e-12

# Encode texts in batches of about this many token positions, so each batch fits in the CPU cache.
_POSITIONS_PER_BATCH = 1024


def _gelu(values: np.ndarray) -> np.ndarray:
    z = np.abs(values) / np.sqrt(2)
    tail = np.polyval(_ERF_POLYNOMIAL, 1 / (1 + _ERF_SCALE * z)) * np.exp(-z * z) / 2
    return values * np.where(values < 0, tail, 1 - tail)


@dataclass(frozen=True, eq=False)
class AttentionEncoder:
    """Encodes a text as the final hidden state of its first token.

    Attributes:
        embeddings: One row per token, in the subword encoder's vocabulary order.
        layers: Layer weights (one row per unit) and biases, keyed by block and name. Block 0 holds
            the position embeddings and the input layer norm.
        heads: The number of attention heads, which split the hidden dimension evenly.
    """

    embeddings: np.ndarray
    layers: Mapping[tuple[int, str], tuple[np.ndarray, np.ndarray]]
    heads: int = 2

    def _dense(self, block: int, name: str, states: np.ndarray) -> np.ndarray:
        weights, bias = self.layers[block, name]
        return states @ weights.T + bias

    def _norm(self, block: int, name: str, states: np.ndarray) -> np.ndarray:
        weights, bias = self.layers[block, name]
        std = np.sqrt(states.var(-1, keepdims=True) + _NORM_EPSILON)
        return (states - states.mean(-1, keepdims=True)) / std * weights[:, 0] + bias

    def _by_head(self, block: int, name: str, states: np.ndarray) -> np.ndarray:
        projected = self._dense(block, name, states)
        return projected.reshape(*states.shape[:2], self.heads, -1).swapaxes(1, 2)

    def _block(
        self, block: int, query_states: np.ndarray, states: np.ndarray
    ) -> np.ndarray:
        keys = self._by_head(block, "key", states)
        scores = (
            self._by_head(block, "query", query_states)
            / np.sqrt(keys.shape[-1])
            @ keys.mT
        )
        weights = np.exp(scores - scores.max(-1, keepdims=True))
        head_outputs = (
            weights
            @ self._by_head(block, "value", states)
            / weights.sum(-1, keepdims=True)
        )
        context = head_outputs.swapaxes(1, 2).reshape(query_states.shape)
        attention_output = self._dense(block, "attention_output", context)
        normalised = self._norm(
            block, "attention_norm", query_states + attention_output
        )
        hidden = _gelu(self._dense(block, "hidden", normalised))
        return self._norm(
            block, "output_norm", normalised + self._dense(block, "output", hidden)
        )

    def vectors(self, token_indices: np.ndarray) -> np.ndarray:
        """Return embeddings for equal-length texts, given as rows of vocabulary indices."""
        position_embeddings = self.layers[0, "position"][0][: token_indices.shape[1]]
        states = self._norm(
            0, "input_norm", self.embeddings[token_indices] + position_embeddings
        )
        last_block = max(block for block, _ in self.layers)
        for block in range(1, last_block + 1):
            states = self._block(
                block, states[:, :1] if block == last_block else states, states
            )
        return states[:, 0]

    def predictor(self, encoder: SubwordEncoder) -> PredictFn:
        """Return a predict function for padded token ids and attention masks. Padding is skipped."""

        def predict(input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
            token_indices = np.searchsorted(encoder.token_ids, input_ids)
            lengths = attention_mask.sum(1)
            outputs = np.empty((len(token_indices), self.embeddings.shape[1]))
            for length in np.unique(lengths):
                bucket = np.flatnonzero(lengths == length)
                num_batches = min(
                    len(bucket), 1 + len(bucket) * length // _POSITIONS_PER_BATCH
                )
                for rows in np.array_split(bucket, num_batches):
                    outputs[rows] = self.vectors(token_indices[rows, :length])
            return outputs

        return predict
