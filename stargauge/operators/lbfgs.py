"""L-BFGS optimizer for a loss aggregated by Spark, using the same constants as Spark ML's perceptron.

This module only handles vectors the size of the network's weights. Training data stays on the executors.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_CORRECTIONS = 10
_TOLERANCE = 1e-6
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_STEPS = 10
_MIN_PROGRESS = 1e-10
# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_DECREASE, _CURVATURE = 1e-4, 0.9


class _LineSearchPoint(NamedTuple):
    """The objective evaluated at one step size along the search direction."""

    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize(objective: Objective, weights: np.ndarray, max_iter: int) -> np.ndarray:
    """Run up to ``max_iter`` iterations and return the weights, stopping early if the loss stops decreasing."""
    loss, gradient = objective(weights)
    corrections = deque(maxlen=_CORRECTIONS)
    losses = deque([np.inf], maxlen=_LOSS_HISTORY_SIZE)
    n_iter = 0
    while (
        n_iter < max_iter
        and min(np.linalg.norm(gradient), max(losses) - loss) > _TOLERANCE
    ):
        direction = _search_direction(gradient, corrections)
        start = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
        initial_step = 1.0 if n_iter else 1 / np.linalg.norm(direction)
        result = (
            _line_search(
                _make_line_objective(objective, weights, direction), start, initial_step
            )
            if start.slope < 0
            else None
        )
        if result and result.step * np.linalg.norm(gradient) >= _MIN_PROGRESS:
            new_weights = weights + result.step * direction
            corrections.append((new_weights - weights, result.gradient - gradient))
            weights = new_weights
            loss = result.loss
            gradient = result.gradient
            losses.append(loss)
            n_iter += 1
        elif corrections:
            corrections.clear()
        else:
            break
    return weights


def _search_direction(
    gradient: np.ndarray, corrections: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over weight deltas ``s`` and gradient deltas ``y``."""
    direction, alphas = -gradient, []
    for s, y in reversed(corrections):
        alphas.append(s @ direction / (s @ y))
        direction -= alphas[-1] * y
    if corrections:
        s, y = corrections[-1]
        direction *= s @ y / (y @ y)
    for (s, y), alpha in zip(corrections, reversed(alphas)):
        direction += (alpha - y @ direction / (s @ y)) * s
    return direction


def _make_line_objective(
    objective: Objective, weights: np.ndarray, direction: np.ndarray
) -> Callable[[float], _LineSearchPoint]:
    def evaluate(step: float) -> _LineSearchPoint:
        loss, gradient = objective(weights + step * direction)
        return _LineSearchPoint(step, loss, gradient @ direction, gradient)

    return evaluate


def _line_search(
    evaluate: Callable[[float], _LineSearchPoint], start: _LineSearchPoint, step: float
) -> _LineSearchPoint | None:
    """Increase the step size until it satisfies the strong Wolfe conditions or brackets one that does."""
    low = start
    for _ in range(_MAX_LINE_SEARCH_STEPS):
        trial = evaluate(step)
        if not np.isfinite(trial.loss):
            step /= 2
        elif _fails_sufficient_decrease(trial, start, low):
            return _zoom(evaluate, start, low, trial)
        elif _meets_curvature_condition(trial, start):
            return trial
        elif trial.slope >= 0:
            return _zoom(evaluate, start, trial, low)
        else:
            low, step = trial, 1.5 * step
    return None


def _zoom(
    evaluate: Callable[[float], _LineSearchPoint],
    start: _LineSearchPoint,
    low: _LineSearchPoint,
    high: _LineSearchPoint,
) -> _LineSearchPoint | None:
    """Find a step size between ``low`` and ``high`` that satisfies the strong Wolfe conditions."""
    for _ in range(_MAX_LINE_SEARCH_STEPS):
        step = _cubic_minimum(*sorted((low, high), key=lambda point: point.step))
        if np.isnan(step):
            break
        trial = evaluate(step)
        if _fails_sufficient_decrease(trial, start, low):
            high = trial
        elif _meets_curvature_condition(trial, start):
            return trial
        else:
            low, high = trial, (
                low if trial.slope * (high.step - low.step) >= 0 else high
            )
    return None


def _fails_sufficient_decrease(
    trial: _LineSearchPoint, start: _LineSearchPoint, low: _LineSearchPoint
) -> bool:
    return (
        trial.loss > start.loss + _DECREASE * trial.step * start.slope
        or trial.loss >= low.loss
    )


def _meets_curvature_condition(
    trial: _LineSearchPoint, start: _LineSearchPoint
) -> bool:
    return abs(trial.slope) <= _CURVATURE * abs(start.slope)


def _cubic_minimum(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the minimizer of the cubic interpolating two points, clipped to the middle 80% of the interval."""
    span = right.step - left.step
    with np.errstate(invalid="ignore", divide="ignore"):
        d1 = left.slope + right.slope - 3 * np.divide(right.loss - left.loss, span)
        d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
        step = right.step - span * (right.slope + d2 - d1) / (
            right.slope - left.slope + 2 * d2
        )
    return np.clip(step, left.step + 0.1 * span, left.step + 0.9 * span)
