"""Fine-tune a pretrained subword encoder, with one independent output per label.

Training is data-parallel local SGD (McDonald et al. 2010; Stich 2019). The encoded rows are split
into shards. For each shard, all workers start from the same weights and run AdamW on their own
partition, and their weights are then averaged. A hash of the seed and a row's content determines
its shard, worker and sort order, so the result depends only on the settings and the data, and task
retries are deterministic.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from labellens.functions.expressions import columns
from labellens.functions.sparse import to_matrix
from labellens.operators.inference import PooledNetwork
from labellens.operators.partials import PartialSums, sum_partials
from labellens.operators.subwords import (
    SubwordEncoder,
    with_label_vector,
    with_token_indices,
)
from labellens.runtime import get_shuffle_partitions
from labellens.sources.workspace import workspace
from labellens.spec import LabelSpec

_COPIES_PER_RUN = 10_000
_TOTALS_KEY = -1

# Approximate default limit on rows per worker per averaging round, which takes seconds to train.
_ROWS_PER_WORKER = 25_000
_MIN_WORKERS = 4

# Adam's beta1 and beta2 (moment decay rates), and epsilon to avoid division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FinetuneSettings:
    """Hyperparameters for fine-tuning.

    Attributes:
        epochs: Number of passes over the training rows.
        learning_rate: Initial learning rate; decays linearly to zero.
        batch_size: Rows per step in each worker.
        weight_decay: AdamW's decoupled weight decay; not applied to biases.
        hidden_units: Size of the new hidden layer between the encoder and the outputs.
        workers: Number of parallel tasks that the training steps are split across. The default
            scales with the number of training rows, regardless of cluster size.
        averagings: Number of times per epoch that the workers' weights are averaged.
        seed: Random seed for initialising the new layers and ordering the rows.
    """

    epochs: int = 2
    learning_rate: float = 0.03
    batch_size: int = 8
    weight_decay: float = 0.01
    hidden_units: int = 128
    workers: int | None = None
    averagings: int = 2
    seed: int = 42


def compute_gradients(
    network: PooledNetwork,
    token_indices: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray, PooledNetwork]:
    """Return a batch's total log loss, its unique token indices and the gradient of its mean loss.

    The embedding gradient has one row per unique token in the batch.
    """
    pooled, hidden, logits = network.activations(token_indices, lengths)
    softplus = np.logaddexp(0, logits)
    grad_logits = (np.exp(logits - softplus) - labels) / len(lengths)
    grad_hidden = (grad_logits @ network.output_weights) * (hidden > 0)
    grad_token = (grad_hidden @ network.hidden_weights) / lengths[:, None]
    unique_tokens, inverse = np.unique(token_indices, return_inverse=True)
    flat_indices = inverse * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)
    token_counts = np.bincount(
        flat_indices, minlength=len(unique_tokens) * len(lengths)
    ).reshape(len(unique_tokens), -1)
    gradient = PooledNetwork(
        embeddings=token_counts.astype(float) @ grad_token,
        hidden_weights=grad_hidden.T @ pooled,
        hidden_bias=grad_hidden.sum(axis=0),
        output_weights=grad_logits.T @ hidden,
        output_bias=grad_logits.sum(axis=0),
    )
    return float((softplus - labels * logits).sum()), unique_tokens, gradient


class _AdamW:
    """In-place AdamW optimiser. Embedding updates are sparse, covering only the batch's tokens."""

    def __init__(self, network: PooledNetwork, weight_decay: float):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in network
        ]
        self._weight_decay = weight_decay
        self.steps = 0

    def step(
        self, unique_tokens: np.ndarray, gradient: PooledNetwork, lr: float
    ) -> None:
        self.steps += 1
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**self.steps) / (
            1 - _MEAN_DECAY**self.steps
        )
        for (weights, exp_avg, exp_avg_sq), grad in zip(self._state, gradient):
            rows = unique_tokens if grad is gradient.embeddings else slice(None)
            exp_avg[rows] = m = _MEAN_DECAY * exp_avg[rows] + (1 - _MEAN_DECAY) * grad
            exp_avg_sq[rows] = v = (
                _SQUARE_DECAY * exp_avg_sq[rows] + (1 - _SQUARE_DECAY) * grad**2
            )
            decay_factor = 1 - lr * self._weight_decay if weights.ndim > 1 else 1
            update = lr * bias_correction * m / (np.sqrt(v) + _EPSILON)
            weights[rows] = decay_factor * weights[rows] - update


class _LinearDecaySchedule(NamedTuple):
    """Linear learning rate decay from ``first`` towards ``last`` over one shard's steps."""

    first: float
    last: float
    steps: int

    def at(self, step: int) -> float:
        return (
            self.first
            + (self.last - self.first) * min(step, self.steps - 1) / self.steps
        )


def _steps(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield mini-batches of up to ``batch_size`` rows, regardless of input batch boundaries."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        *full_batches, last_batch = (
            rows.slice(start, batch_size) for start in range(0, len(rows), batch_size)
        )
        yield from full_batches
        remainder = [last_batch]
    yield from remainder


def _train_shard(
    shard: DataFrame,
    initial_network: PooledNetwork,
    lr_schedule: _LinearDecaySchedule,
    settings: FinetuneSettings,
    seed: int,
) -> PooledNetwork:
    """Train on one shard and return the average of the workers' networks, weighted by row count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> PartialSums:
        network = PooledNetwork(*(param.copy() for param in initial_network))
        optimiser, row_count, total_loss = (
            _AdamW(network, settings.weight_decay),
            0,
            0.0,
        )
        for batch in _steps(batches, settings.batch_size):
            loss, unique_tokens, gradient = compute_gradients(
                network,
                batch["places"].flatten().to_numpy(),
                batch["places"].value_lengths().to_numpy(),
                to_matrix(batch["labels"], len(network.output_bias)),
            )
            optimiser.step(unique_tokens, gradient, lr_schedule.at(optimiser.steps))
            row_count, total_loss = row_count + len(batch), total_loss + loss
        weighted_params = {
            key: row_count * param.ravel() for key, param in enumerate(network)
        }
        return {**weighted_params, _TOTALS_KEY: np.array([row_count, total_loss])}

    shuffle_key = xxhash64("draw", lit(seed))
    partitioned = shard.repartitionById(
        settings.workers, pmod(shuffle_key, settings.workers).cast("int")
    )
    sums = sum_partials(
        partitioned.sortWithinPartitions(shuffle_key), settings.workers, train_partition
    )
    row_count, total_loss = sums.get(_TOTALS_KEY, (0, 0))
    if not row_count:
        return initial_network
    _logger.info(
        "Trained on %d rows at a mean loss of %.4f", row_count, total_loss / row_count
    )
    averages = [
        (sums[key] / row_count).reshape(param.shape)
        for key, param in enumerate(initial_network)
    ]
    return PooledNetwork(*averages)


def _init_network(
    embeddings: np.ndarray,
    base_rates: np.ndarray,
    hidden_units: int,
    rng: np.random.Generator,
) -> PooledNetwork:
    """Add randomly initialised layers to the encoder, with output biases at the base-rate log-odds."""
    embedding_dim = embeddings.shape[1]
    return PooledNetwork(
        embeddings=embeddings.astype(np.float64),
        hidden_weights=rng.normal(
            0, np.sqrt(2 / embedding_dim), (hidden_units, embedding_dim)
        ),
        hidden_bias=np.zeros(hidden_units),
        output_weights=rng.normal(
            0, np.sqrt(1 / hidden_units), (len(base_rates), hidden_units)
        ),
        output_bias=np.log(base_rates / (1 - base_rates)),
    )


def _assign_shards(encoded: DataFrame, settings: FinetuneSettings) -> DataFrame:
    """Assign each row a deterministic pseudorandom ``draw`` and the ``shard`` derived from it.

    Duplicate rows are counted and then numbered in chunks, so each gets a different hash without
    all of them being shuffled to one task.
    """
    row_counts = encoded.groupBy("places", "labels").count()
    chunks = row_counts.select(
        "*", *columns(first=f"explode(sequence(1, count, {_COPIES_PER_RUN}))")
    )
    chunks = chunks.repartition(
        get_shuffle_partitions(encoded.sparkSession), "places", "labels", "first"
    )
    chunk_end = f"least(first + {_COPIES_PER_RUN - 1}, count)"
    copies = chunks.select("*", *columns(copy=f"explode(sequence(first, {chunk_end}))"))
    row_hash = f"xxhash64({settings.seed}L, places, labels, copy)"
    shard_cols = columns(
        draw=row_hash, shard=f"pmod({row_hash}, {settings.averagings})"
    )
    return copies.select("places", "labels", *shard_cols)


def finetune(
    train: DataFrame,
    encoder: SubwordEncoder,
    embeddings: np.ndarray,
    spec: LabelSpec,
    settings: FinetuneSettings = FinetuneSettings(),
) -> PooledNetwork:
    """Train the pretrained ``embeddings`` and two new layers on examples with cleaned text.

    Raises:
        ValueError: If there are no training rows.
    """
    label_cols = spec.per_label("true")
    row_count, *positive_counts = train.selectExpr(
        "count(*)", *(f"sum({name})" for name in label_cols)
    ).first()
    if not row_count:
        raise ValueError("There are no training rows")
    if settings.workers is None:
        required_workers = ceil(row_count / (settings.averagings * _ROWS_PER_WORKER))
        settings = replace(settings, workers=max(required_workers, _MIN_WORKERS))
    rng = np.random.default_rng(settings.seed)
    base_rates = (np.array(positive_counts) + 0.5) / (row_count + 1)
    network = _init_network(embeddings, base_rates, settings.hidden_units, rng)
    shard_order = [
        n for _ in range(settings.epochs) for n in rng.permutation(settings.averagings)
    ]
    steps_per_shard = ceil(
        row_count / (settings.averagings * settings.workers * settings.batch_size)
    )
    learning_rates = np.linspace(settings.learning_rate, 0, len(shard_order) + 1)

    encoded = with_token_indices(train.select("comment_text", *label_cols), encoder)
    sharded = _assign_shards(with_label_vector(encoded, spec), settings)
    with workspace(train.sparkSession) as scratch:
        shards = scratch.store(sharded, partition_by=["shard"])
        for shard_id, (start_lr, end_lr) in zip(shard_order, pairwise(learning_rates)):
            lr_schedule, seed = _LinearDecaySchedule(
                start_lr, end_lr, steps_per_shard
            ), int(rng.integers(2**31))
            network = _train_shard(
                shards.filter(f"shard = {shard_id}"),
                network,
                lr_schedule,
                settings,
                seed,
            )
    return network
