"""Vector-free L-BFGS: vectors stay on the executors and the driver only needs their dot products.

History size, line search and stopping criteria match MLlib, so both take the same steps.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import RDD

HISTORY_SIZE = 10
TOLERANCE = 1e-6
PLATEAU_LENGTH = 20

# Strong Wolfe constants, and the trial limit for each line search phase (bracketing and zoom).
WOLFE_C1 = 1e-4
WOLFE_C2 = 0.9
MAX_LINE_SEARCH_TRIALS = 10


@dataclass(frozen=True)
class Point:
    """Optimizer state: the weights and a *basis* for the search direction.

    The basis holds the recent (step, gradient difference) pairs, followed by the current gradient.

    Attributes:
        shards: The sharded weight and basis vectors.
        objective: The objective value at this point.
        products: The Gram matrix (pairwise dot products) of the basis.
        age: The number of iterations taken to reach this point.
    """

    shards: RDD
    objective: float
    products: np.ndarray
    age: int


@dataclass(frozen=True)
class _Trial:
    step: float
    slope: float
    point: Point


# Applies a step, given as coefficients of a point's basis vectors, and returns the new point.
StepFunction = Callable[[Point, np.ndarray], Point]


def minimize(
    point: Point, step_fn: StepFunction, max_iterations: int
) -> tuple[Point, list[float]]:
    """Run L-BFGS and return the final point and the objective history, starting at iteration 0."""
    objectives, n_corrections = [point.objective], 0
    while point.age < max_iterations and not _has_converged(point, objectives):
        next_point = _line_search(
            point, _search_direction(point.products, n_corrections), step_fn
        )
        if next_point:
            point.shards.unpersist()
            point = next_point
            n_corrections = min(n_corrections + 1, HISTORY_SIZE)
            objectives.append(point.objective)
        elif n_corrections:
            n_corrections = 0
        else:
            break
    return point, objectives


def _has_converged(point: Point, objectives: list[float]) -> bool:
    recent = objectives[-PLATEAU_LENGTH:]
    has_plateaued = (
        len(recent) > 1 and max(recent) - point.objective <= TOLERANCE * objectives[0]
    )
    return has_plateaued or point.products[-1, -1] ** 0.5 <= max(
        TOLERANCE * point.objective, 1e-8
    )


def _search_direction(gram: np.ndarray, n_corrections: int) -> np.ndarray:
    """Compute the search direction as basis coefficients, using the two-loop recursion."""
    direction = np.append(np.zeros(len(gram) - 1), -1.0)
    step_indices = range(len(gram) - 3, -1, -2)[:n_corrections]
    alphas = {}
    for i in step_indices:
        alphas[i] = gram[i] @ direction / gram[i, i + 1]
        direction[i + 1] -= alphas[i]
    if step_indices:
        direction *= gram[-3, -2] / gram[-2, -2]
    for i in reversed(step_indices):
        direction[i] += alphas[i] - gram[i + 1] @ direction / gram[i, i + 1]
    return direction


def _line_search(
    point: Point, direction: np.ndarray, step_fn: StepFunction
) -> Point | None:
    """Return a point meeting the strong Wolfe conditions, or None. Unpersists rejected points."""
    start = low = _Trial(0.0, point.products[-1] @ direction, point)
    step = 1.0 if point.age else (direction @ point.products @ direction) ** -0.5
    high, trials_left = None, MAX_LINE_SEARCH_TRIALS
    while trials_left and np.isfinite(step):
        candidate = step_fn(point, step * direction)
        trial = _Trial(step, candidate.products[-1, -3] / step, candidate)
        was_unbracketed = high is None
        meets_armijo = (
            candidate.objective <= point.objective + WOLFE_C1 * step * start.slope
        )
        if not meets_armijo or candidate.objective >= low.point.objective:
            high = trial
        elif abs(trial.slope) <= WOLFE_C2 * abs(start.slope):
            return candidate
        else:
            has_overshot = trial.slope * (high.step - low.step if high else 1) >= 0
            low, high = trial, low if has_overshot else high
        candidate.shards.unpersist()
        trials_left = (
            MAX_LINE_SEARCH_TRIALS if high and was_unbracketed else trials_left - 1
        )
        step = _cubic_minimum(low, high) if high else step * 1.5
    return None


def _cubic_minimum(*endpoints: _Trial) -> float:
    """Minimize the cubic interpolant of two trials, clipped to the middle 80% of their interval."""
    left, right = sorted(endpoints, key=lambda trial: trial.step)
    width = right.step - left.step
    d1 = (
        left.slope
        + right.slope
        - 3 * (right.point.objective - left.point.objective) / width
    )
    d2 = np.sqrt(d1**2 - left.slope * right.slope)
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(fraction, 0.1, 0.9)
