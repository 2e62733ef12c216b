"""Fit one regularised logistic regression per label, sharing passes over the data.

For each label the objective is ``(|w|^2 + b^2) / 2 + C * sum(weight * log loss)``. MLlib's
``LogisticRegression`` does not penalise the intercept and scans the data once per label and
iteration, so it produces a different model at many times the cost. Here the feature vectors are
cached once in compact blocks, and each pass computes the loss and gradient for every label and
variant that has not yet converged.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, inf, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labellens.functions.expressions import literal
from labellens.functions.numeric import divide_or_null
from labellens.operators.blocks import (
    Block,
    compute_block_totals,
    find_most_frequent_rows,
    pack_blocks,
    unpack_blocks,
)
from labellens.operators.descent import (
    ConvergenceError,
    DescentOptimiser,
    ObjectiveEvaluation,
    dot,
)
from labellens.operators.features import Featuriser
from labellens.operators.partials import (
    DIRECT_TASKS,
    FAN_IN,
    PartialSums,
    to_scaled_float16,
    sum_partials,
    to_float64,
)
from labellens.operators.relational import aggregate_to_rows
from labellens.operators.scoring import LinearModel
from labellens.runtime import cached, run_concurrently, get_shuffle_partitions
from labellens.spec import LabelSpec

# Minimum feature entries per task to justify the cost of returning a full gradient.
_MIN_TASK_ENTRIES = 400_000

# With fewer features than this, a gradient is too small to be worth sending in half precision.
_MIN_HALF_PRECISION_WIDTH = 4_096

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SolverSettings:
    """Settings for the logistic regression solver.

    Attributes:
        c: Inverse regularisation strength; lower values regularise more.
        max_passes: Fail if the solver has not converged after this many passes.
        tolerance: Stop once the objective's estimated relative gap to its minimum is within this
            value. The criterion is independent of the row count.
    """

    c: float = 1.0
    max_passes: int = 1_000
    tolerance: float = 1e-9


class _BinaryProblem(NamedTuple):
    """A binary logistic regression problem, defined by a label and its class weights."""

    label_index: int
    negative_weight: float
    positive_weight: float


def compute_balanced_weights(train: DataFrame, spec: LabelSpec) -> DataFrame:
    """Compute row weights per label and class ``y`` that give each class half the total weight."""
    row_exprs = [
        {
            "label": literal(label),
            "y": str(y),
            "class_count": f"count_if(true_{label} = {y})",
            "weight": divide_or_null("count(*)", f"2 * count_if(true_{label} = {y})"),
        }
        for label in spec.labels
        for y in (0, 1)
    ]
    return aggregate_to_rows(train, row_exprs)


def _get_sum_views(
    sums: PartialSums, problem_index: int, width: int
) -> list[np.ndarray]:
    """Return views of a problem's sums: loss, curvature per row group, gradient and moments.

    Loss and curvature are stored under an even key, and the model-sized arrays under the next key.
    """
    loss, curvature_sums = np.split(sums[2 * problem_index], [1])
    gradient, moments = np.split(sums[2 * problem_index + 1], [width + 1])
    return [loss, curvature_sums, gradient, moments.reshape(-1, width)]


def _penalise_and_downcast(
    sums: PartialSums, trial_params: np.ndarray, use_float16: Sequence[bool]
) -> dict[int, np.ndarray]:
    """Add the L2 penalty gradient, then downcast the model-sized sums to float32 or float16.

    The data and penalty gradients cancel at the optimum. Downcasting after adding them makes the
    rounding error shrink with the gradient, so it does not limit the achievable tolerance.
    """
    results = dict(sums)
    for key, total in sums.items():
        if key % 2:
            params = trial_params[key // 2]
            penalised = total + np.pad(params, (0, len(total) - len(params)))
            results[key] = (
                to_scaled_float16(penalised)
                if use_float16[key // 2]
                else penalised.astype(np.float32)
            )
    return results


def _accumulate(
    sums: list[np.ndarray],
    block: Block,
    group_ids: np.ndarray,
    problem: _BinaryProblem,
    params: np.ndarray,
) -> None:
    """Add a block to a problem's sums. ``group_ids`` numbers frequent rows from 1; others are 0."""
    loss, curvature_sums, gradient, moments = sums
    positive_counts = block.positives[problem.label_index]
    positive_weights = problem.positive_weight * positive_counts
    negative_weights = problem.negative_weight * (block.copies - positive_counts)
    logits = block.vectors.times(params[:-1]) + params[-1]
    loss_if_correct = np.log1p(np.exp(-np.abs(logits)))
    loss_if_positive = loss_if_correct - np.minimum(logits, 0)
    loss_if_negative = loss_if_correct + np.maximum(logits, 0)
    prob_positive = np.exp(-loss_if_positive)
    prob_negative = np.exp(-loss_if_negative)
    residuals = negative_weights * prob_positive - positive_weights * prob_negative
    curvature = (negative_weights + positive_weights) * prob_positive * prob_negative

    loss += dot(positive_weights, loss_if_positive) + dot(
        negative_weights, loss_if_negative
    )
    curvature_sums += np.bincount(group_ids, curvature, len(curvature_sums))
    gradient[:-1] += block.vectors.column_sums(residuals)
    gradient[-1] += residuals.sum()
    for power, moment in enumerate(moments, 1):
        moment += block.vectors.column_sums(curvature * (group_ids == 0), power)


class _TrainingSet:
    """Runs optimisation passes over cached blocks of training rows."""

    def __init__(self, blocks: DataFrame, width: int, spec: LabelSpec):
        self._blocks, self._width = blocks, width
        self.totals, self.repeated = run_concurrently(
            blocks.sparkSession,
            lambda: compute_block_totals(blocks, spec),
            lambda: find_most_frequent_rows(blocks, width),
        )
        target_tasks = ceil((self.totals.entry_count + 1) / _MIN_TASK_ENTRIES)
        # The partition count limits the task count, so a deeper merge tree would only add work.
        max_tasks = max(blocks.rdd.getNumPartitions(), FAN_IN)
        self._tasks = min(
            target_tasks, max_tasks, get_shuffle_partitions(blocks.sparkSession)
        )

    def evaluate(
        self, optimisers: Mapping[_BinaryProblem, DescentOptimiser]
    ) -> Iterator[ObjectiveEvaluation]:
        """Evaluate each problem's penalised objective at its optimiser's trial point in one pass."""
        problems = list(optimisers)
        width = self._width
        repeated_keys = self.repeated.keys
        group_count = 1 + len(repeated_keys)
        sizes = [
            (1 + group_count, 1 + width * (3 if opt.wants_moments else 1))
            for opt in optimisers.values()
        ]
        allow_float16 = (
            width >= _MIN_HALF_PRECISION_WIDTH and self._tasks > DIRECT_TASKS
        )
        use_float16 = [
            allow_float16 and not opt.wants_precision for opt in optimisers.values()
        ]
        trial_params = np.array([opt.trial for opt in optimisers.values()])
        broadcast_params = self._blocks.sparkSession.sparkContext.broadcast(
            trial_params
        )

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> PartialSums:
            sums = dict(enumerate(map(np.zeros, np.ravel(sizes))))
            views = [
                _get_sum_views(sums, index, width) for index in range(len(problems))
            ]
            for block in unpack_blocks(batches, width):
                group_ids = np.zeros(len(block.keys), int)
                for group_id, key in enumerate(repeated_keys, 1):
                    group_ids[block.keys == key] = group_id
                for problem_sums, problem, params in zip(
                    views, problems, broadcast_params.value
                ):
                    _accumulate(problem_sums, block, group_ids, problem, params)
            return sums

        def finalise_sums(sums: PartialSums) -> dict[int, np.ndarray]:
            return _penalise_and_downcast(sums, broadcast_params.value, use_float16)

        try:
            collected = sum_partials(
                self._blocks, self._tasks, aggregate_partition, FAN_IN, finalise_sums
            )
        finally:
            broadcast_params.destroy()
        totals = {key: to_float64(total) for key, total in collected.items()}
        for index, params in enumerate(trial_params):
            (loss,), curvature_sums, gradient, moments = _get_sum_views(
                totals, index, width
            )
            yield ObjectiveEvaluation(
                loss=loss + dot(params, params) / 2,
                gradient=gradient,
                repeated_masses=curvature_sums[1:],
                mass=curvature_sums[0],
                moments=moments if len(moments) else None,
            )

    def minimise(
        self, optimisers: Mapping[_BinaryProblem, DescentOptimiser], max_passes: int
    ) -> None:
        """Step the optimisers together, excluding each from later passes once it has converged."""
        active, passes = dict(optimisers), 0
        while active and passes < max_passes:
            passes += 1
            _logger.info(
                "Pass %d, for %d of %d classifiers",
                passes,
                len(active),
                len(optimisers),
            )
            for opt, evaluation in zip(active.values(), list(self.evaluate(active))):
                opt.advance(evaluation)
            active = {
                problem: opt for problem, opt in active.items() if not opt.converged
            }
        if active:
            raise ConvergenceError(
                f"Some classifiers had not converged after {passes} passes"
            )


def fit_classifiers(
    train: DataFrame,
    featuriser: Featuriser,
    spec: LabelSpec,
    balanced: Sequence[bool] = (False,),
    settings: SolverSettings = SolverSettings(),
) -> list[LinearModel]:
    """Fit one model per flag in ``balanced``, using balanced class weights where it is true.

    A label that is constant in training gets zero coefficients and an infinite intercept, so the
    model always predicts that constant.

    Raises:
        ValueError: If there are no training rows.
        ConvergenceError: If a classifier does not reach the tolerance.
    """
    params = np.zeros((len(balanced), len(spec.labels), featuriser.width + 1))
    with cached(pack_blocks(train, featuriser, spec)) as blocks:
        training_set = _TrainingSet(blocks, featuriser.width, spec)
        _, row_count, positive_counts = training_set.totals
        if not row_count:
            raise ValueError("There are no training rows")
        problems = {}
        optimisers = {}
        repeated_vectors = training_set.repeated.vectors
        overlaps = featuriser.overlaps()
        for variant, index in np.ndindex(params.shape[:2]):
            initial_params, class_counts = params[variant, index], (
                row_count - positive_counts[index],
                positive_counts[index],
            )
            if 0 in class_counts:
                initial_params[-1] = inf if positive_counts[index] else -inf
                continue
            weights = [
                row_count / (2 * count) if balanced[variant] else 1
                for count in class_counts
            ]
            initial_params[-1] = log(
                weights[1] * class_counts[1] / (weights[0] * class_counts[0])
            )
            problem = _BinaryProblem(
                index, *(settings.c * weight for weight in weights)
            )
            problems[variant, index] = problem
            optimisers[problem] = DescentOptimiser(
                initial_params.copy(), repeated_vectors, settings.tolerance, overlaps
            )
        training_set.minimise(optimisers, settings.max_passes)
    for key, problem in problems.items():
        params[key] = optimisers[problem].trial
    return [LinearModel(fitted[:, :-1], fitted[:, -1]) for fitted in params]
