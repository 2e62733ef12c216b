"""The optimiser that updates a distributed logistic regression between passes over the data.

Each step costs a full pass over the training rows, so the method is chosen to need few steps:
L-BFGS (Nocedal 1980), preconditioned with a cheap Hessian approximation. On text it needs a quarter
to a half as many passes as plain L-BFGS, and the advantage grows with the data size. A point is one
label's coefficients followed by its intercept.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 12
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-8
_LOSS_RESOLUTION = 1e-13

# Needing more steps than this indicates a poor Hessian approximation, which also underestimates
# the remaining decrease in loss.
_TYPICAL_STEP_COUNT = 30

# Minimum curvature per feature beyond that step count; the regularisation penalty alone gives 1.
_SLOW_SEARCH_FLOOR = 10


class ConvergenceError(RuntimeError):
    """Raised when a fit stops before reaching its tolerance."""


class ObjectiveEvaluation(NamedTuple):
    """The objective evaluated at one point. A row's curvature is ``weight * p * (1 - p)``.

    Attributes:
        loss: The value of the objective.
        gradient: The gradient of the objective.
        repeated_masses: The curvature of each frequent row, summed over its duplicates.
        mass: The total curvature of all other rows.
        moments: If requested, each feature's first and second moments, weighted by that curvature.
    """

    loss: float
    gradient: np.ndarray
    repeated_masses: np.ndarray
    mass: float
    moments: np.ndarray | None


class FeatureOverlaps(NamedTuple):
    """In every row, feature ``parts[i]`` is at least ``ratios[i]`` times feature ``wholes[i]``.

    These lower bounds sum to at most the part's value, and ``parts`` and ``wholes`` are disjoint.
    """

    parts: np.ndarray = np.zeros(0, np.intp)
    wholes: np.ndarray = np.zeros(0, np.intp)
    ratios: np.ndarray = np.zeros(0)


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without starting BLAS threads that would compete with Spark tasks."""
    return float(np.einsum("i,i", a, b))


def build_preconditioner(
    curvature: float,
    moments: np.ndarray,
    repeated: np.ndarray,
    overlaps: FeatureOverlaps = FeatureOverlaps(),
    floor: float = 1,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies a vector by the inverse of an approximate Hessian.

    For most rows the approximation is exact in the intercept and diagonal in the centred features,
    after regressing ``overlaps.wholes`` out of ``overlaps.parts``. Without that correction, the
    near-collinearity of a word and its bigrams would require more steps as the row count grows.

    A diagonal is a poor fit for a heavily duplicated text, whose features are perfectly correlated,
    so the outer product of each row of ``repeated`` is added exactly, using the Woodbury identity.

    When classes are nearly separable, a few rows dominate the curvature and the diagonal is
    uninformative for rare features. A higher diagonal ``floor`` keeps their steps on a similar scale.
    """
    first_moment, second_moment = moments
    parts, wholes, ratios = overlaps
    mean = first_moment / (1 + curvature)
    num_features = len(first_moment)
    cross_moment = ratios * second_moment[wholes]
    slopes = cross_moment / (1 + second_moment[wholes])
    residual_first = first_moment - np.bincount(
        parts, slopes * first_moment[wholes], num_features
    )
    residual_second = second_moment - np.bincount(
        parts, slopes * cross_moment, num_features
    )
    diagonal = floor + np.maximum(
        residual_second - residual_first**2 / (1 + curvature), 0
    )

    def solve_diagonal(vector: np.ndarray) -> np.ndarray:
        scaled = vector[:-1] - mean * vector[-1]
        scaled -= np.bincount(parts, slopes * scaled[wholes], num_features)
        scaled /= diagonal
        scaled -= np.bincount(wholes, slopes * scaled[parts], num_features)
        return np.append(scaled, vector[-1] / (1 + curvature) - dot(mean, scaled))

    solved = np.reshape([solve_diagonal(row) for row in repeated], repeated.shape)
    capacitance_matrix = np.eye(len(repeated)) + np.einsum(
        "ai,bi->ab", repeated, solved
    )

    def solve(vector: np.ndarray) -> np.ndarray:
        coefficients = np.linalg.solve(
            capacitance_matrix, np.einsum("ai,i->a", solved, vector)
        )
        return solve_diagonal(vector) - np.einsum("a,ai->i", coefficients, solved)

    return solve


class DescentOptimiser:
    """L-BFGS optimiser whose ``trial`` points the caller evaluates; the last one is the solution.

    Args:
        start: The initial trial point.
        repeated: The feature vectors of the most frequent rows.
        tolerance: ``converged`` is set once the predicted decrease is within this fraction of the loss.
        overlaps: Co-occurring features. They speed up convergence without changing the optimum.
    """

    def __init__(
        self,
        start: np.ndarray,
        repeated: np.ndarray,
        tolerance: float,
        overlaps: FeatureOverlaps = FeatureOverlaps(),
    ):
        self.trial = self._point = start
        self.converged = False
        self._repeated = np.column_stack([repeated, np.ones(len(repeated))])
        self._tolerance = tolerance
        self._overlaps = overlaps
        self._steps = 0
        self._stride = 1.0
        self._direction = np.zeros_like(start)
        self._current: ObjectiveEvaluation | None = None
        self._mean_moments = np.zeros((2, len(start) - 1))
        self._history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=_HISTORY_SIZE
        )

    @property
    def wants_moments(self) -> bool:
        """Whether to refresh moments: only at steps 0, 2, 4, 8..., as they double a pass's cost."""
        return self._steps != 1 and self._steps.bit_count() <= 1

    @property
    def wants_precision(self) -> bool:
        """Whether the next pass needs a precise gradient.

        An approximate gradient suffices unless moments are due or the line search is backtracking,
        which the approximation may have caused.
        """
        return self.wants_moments or self._stride < 1

    def advance(self, evaluation: ObjectiveEvaluation) -> None:
        """Accept the trial point if it meets the sufficient decrease condition, else backtrack."""
        if self._current is not None:
            slope = self._stride * dot(self._current.gradient, self._direction)
            loss_delta = evaluation.loss - self._current.loss
            if (
                loss_delta
                > _SUFFICIENT_DECREASE * slope + _LOSS_RESOLUTION * evaluation.loss
            ):
                self._stride *= np.clip(-slope / (2 * (loss_delta - slope)), 0.1, 0.5)
                if self._stride < _MIN_STEP_SIZE:
                    raise ConvergenceError(
                        "No step along the search direction lowers the loss"
                    )
                self.trial = self._point + self._stride * self._direction
                return
            step = self.trial - self._point
            grad_delta = evaluation.gradient - self._current.gradient
            if (curvature := dot(step, grad_delta)) > 0:
                self._history.append((step, grad_delta, curvature))
        if evaluation.moments is not None and evaluation.mass > 0:
            self._mean_moments = evaluation.moments / evaluation.mass
        self._point, self._current = self.trial, evaluation
        self._steps += 1
        self._direction, self._stride = -self._newton_step(evaluation), 1.0
        self.trial = self._point + self._direction
        predicted_decrease = -dot(evaluation.gradient, self._direction) / 2
        safety_factor = max(self._steps / _TYPICAL_STEP_COUNT, 1) ** 4
        self.converged = (
            predicted_decrease * safety_factor <= self._tolerance * evaluation.loss
        )

    def _newton_step(self, evaluation: ObjectiveEvaluation) -> np.ndarray:
        """Multiply the gradient by the estimated inverse Hessian using the two-loop recursion."""
        repeated = self._repeated * np.sqrt(evaluation.repeated_masses)[:, None]
        moments = self._mean_moments * evaluation.mass
        floor = _SLOW_SEARCH_FLOOR if self._steps > _TYPICAL_STEP_COUNT else 1
        precondition = build_preconditioner(
            evaluation.mass, moments, repeated, self._overlaps, floor
        )
        vector, alphas = evaluation.gradient.copy(), []
        for step, grad_delta, curvature in reversed(self._history):
            alphas.append(dot(step, vector) / curvature)
            vector -= alphas[-1] * grad_delta
        vector = precondition(vector)
        if self._history:
            _, grad_delta, curvature = self._history[-1]
            vector *= curvature / dot(grad_delta, precondition(grad_delta))
        for step, grad_delta, curvature in self._history:
            vector += (alphas.pop() - dot(grad_delta, vector) / curvature) * step
        return vector
