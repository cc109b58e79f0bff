"""Batched L-BFGS for minimising several smooth convex functions, evaluating them all in each pass over the data."""

from collections import deque
from collections.abc import Callable, Generator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# The objective value and gradient at a point.
Evaluation = tuple[float, np.ndarray]

HISTORY_SIZE = 10
# Stop once the gradient norm, or the improvement over this many objective values, is within the relative tolerance.
CONVERGENCE_WINDOW = 20
GRADIENT_TOLERANCE = 1e-8
# The strong Wolfe constants (sufficient decrease, curvature) and the maximum trials per bracketing or zoom phase.
LEAST_DECREASE = 1e-4
MOST_SLOPE = 0.9
STEP_TRIALS = 10


class _LineSearchPoint(NamedTuple):
    step: float
    value: float
    slope: float
    gradient: np.ndarray


def _interpolate_cubic(a: _LineSearchPoint, b: _LineSearchPoint) -> float:
    """Return the step that minimises the cubic interpolant of two points, clipped away from both endpoints."""
    left, right = sorted([a, b], key=lambda point: point.step)
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = np.sqrt(max(d1 * d1 - left.slope * right.slope, 0))
    return right.step - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )


def _line_search(
    point: np.ndarray, direction: np.ndarray, start: _LineSearchPoint, step: float
) -> Generator[np.ndarray, Evaluation, _LineSearchPoint | None]:
    """Search along `direction` for a step satisfying the strong Wolfe conditions. Return None on failure."""
    low, high, trials_left = start, None, STEP_TRIALS
    while trials_left:
        value, gradient = yield point + step * direction
        candidate = _LineSearchPoint(step, value, gradient @ direction, gradient)
        was_unbracketed = high is None
        if (
            value > start.value + LEAST_DECREASE * step * start.slope
            or value >= low.value
        ):
            high = candidate
        elif abs(candidate.slope) <= MOST_SLOPE * abs(start.slope):
            return candidate
        elif candidate.slope * (1 if was_unbracketed else high.step - low.step) >= 0:
            low, high = candidate, low
        else:
            low = candidate
        trials_left = STEP_TRIALS if was_unbracketed and high else trials_left - 1
        step = _interpolate_cubic(low, high) if high else 1.5 * step
    return None


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction using the L-BFGS two-loop recursion.

    `history` holds (position delta, gradient delta) pairs, most recent first.
    """
    direction, alphas = -gradient, []
    for delta_x, delta_grad in history:
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    if history:
        delta_x, delta_grad = history[0]
        direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(reversed(history), reversed(alphas)):
        direction += (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
    return direction


def _run_lbfgs(
    point: np.ndarray, max_iter: int, tolerance: float
) -> Generator[np.ndarray, Evaluation, np.ndarray]:
    """Run L-BFGS from `point` as a coroutine that yields each point to evaluate and returns the best one."""
    value, gradient = yield point
    history = deque(maxlen=HISTORY_SIZE)
    recent_values = deque([np.inf], maxlen=CONVERGENCE_WINDOW)
    min_delta = tolerance * abs(value)
    for iteration in range(max_iter):
        if max(recent_values) - value <= min_delta or np.linalg.norm(gradient) <= max(
            tolerance * abs(value), GRADIENT_TOLERANCE
        ):
            break
        direction = _compute_search_direction(gradient, history)
        step = 1.0 if iteration else 1 / np.linalg.norm(direction)
        accepted = yield from _line_search(
            point,
            direction,
            _LineSearchPoint(0.0, value, gradient @ direction, gradient),
            step,
        )
        if accepted:
            history.appendleft(
                (accepted.step * direction, accepted.gradient - gradient)
            )
            point = point + accepted.step * direction
            value = accepted.value
            gradient = accepted.gradient
            recent_values.append(value)
        elif history:
            history.clear()
        else:
            break
    return point


def minimise_all(
    evaluate: Callable[[Mapping[int, np.ndarray]], Mapping[int, Evaluation]],
    initial_points: Sequence[np.ndarray],
    max_iter: int,
    tolerance: float,
) -> list[np.ndarray]:
    """Return the minimiser of each function. `evaluate` receives one point per unfinished function, keyed by index."""
    optimisers = [_run_lbfgs(point, max_iter, tolerance) for point in initial_points]
    pending = dict(enumerate(map(next, optimisers)))
    solutions = list(initial_points)
    while pending:
        for index, evaluation in evaluate(pending).items():
            try:
                pending[index] = optimisers[index].send(evaluation)
            except StopIteration as stop:
                solutions[index] = stop.value
                del pending[index]
    return solutions
