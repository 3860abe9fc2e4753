"""Quasi-Newton optimisation that delegates loss evaluation to the caller, so many fits can share one data pass.

Each run is a generator: it yields a point and is sent the loss and gradient at that point. It uses L-BFGS (Nocedal and
Wright, 2006) or, with an L1 penalty, OWL-QN (Andrew and Gao, 2007). The line searches use Spark ML's settings, so a
fit stopped after a few iterations ends at the same point as Spark ML's.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Generator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
_CONVERGENCE_WINDOW = 20
_DECREASE, _CURVATURE = 1e-4, 0.9

type Asking[Result] = Generator[np.ndarray, tuple[float, np.ndarray], Result]


class _Point(NamedTuple):
    """The objective value and gradient at ``at``. The ``smooth_*`` fields exclude the L1 penalty."""

    at: np.ndarray
    smooth_value: float
    smooth_gradient: np.ndarray
    value: float
    gradient: np.ndarray


class _Trial(NamedTuple):
    step: float
    value: float
    slope: float


@dataclass(frozen=True)
class ElasticNetOptimizer:
    """Minimise a loss with per-coordinate L1 and L2 penalties."""

    l1: np.ndarray
    l2: np.ndarray

    def path(self, x0: np.ndarray, max_iter: int) -> Asking[list[np.ndarray]]:
        """Return ``x0`` and each iterate. Stop early on convergence or two consecutive failures to find a step."""
        points, history, failed = (
            [(yield from self._evaluate(x0))],
            deque(maxlen=_HISTORY_SIZE),
            False,
        )
        line_search = self._step_in_orthant if self.l1.any() else self._step
        while len(points) <= max_iter and not _has_converged(points):
            current = points[-1]
            direction = _search_direction(current.gradient, history)
            next_point = (
                None
                if direction is None
                else (yield from line_search(current, direction, len(points) == 1))
            )
            if next_point is None and failed:
                break
            if failed := next_point is None:
                history.clear()
            else:
                history.append(
                    (
                        next_point.at - current.at,
                        next_point.smooth_gradient - current.smooth_gradient,
                    )
                )
                points.append(next_point)
        return [point.at for point in points]

    def _evaluate(self, x: np.ndarray) -> Asking[_Point]:
        loss, gradient = yield x
        loss = loss + self.l2 @ x**2 / 2
        gradient = gradient + self.l2 * x
        gradient_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - self.l1, 0)
        pseudo_gradient = np.where(
            x == 0, gradient_at_zero, gradient + self.l1 * np.sign(x)
        )
        return _Point(x, loss, gradient, loss + self.l1 @ np.abs(x), pseudo_gradient)

    def _step(
        self, current: _Point, direction: np.ndarray, is_first: bool
    ) -> Asking[_Point | None]:
        """Run a strong Wolfe line search: grow the step until an acceptable one is found or bracketed, then zoom."""
        slope = current.gradient @ direction
        step = 1 / np.linalg.norm(direction) if is_first else 1.0
        low = _Trial(0.0, current.value, slope)
        high = None
        attempts_left = 10 if slope <= 0 else 0
        while attempts_left:
            point = yield from self._evaluate(current.at + step * direction)
            trial = _Trial(step, point.value, point.gradient @ direction)
            was_unbracketed = high is None
            if (
                trial.value > current.value + _DECREASE * step * slope
                or trial.value >= low.value
            ):
                high = trial
            elif abs(trial.slope) <= _CURVATURE * abs(slope):
                return point
            else:
                if trial.slope * (1 if was_unbracketed else high.step - low.step) >= 0:
                    high = low
                low = trial
            attempts_left = 10 if was_unbracketed and high else attempts_left - 1
            step = _cubic_minimum(*sorted((low, high))) if high else 1.5 * step
        return None

    def _step_in_orthant(
        self, current: _Point, direction: np.ndarray, is_first: bool
    ) -> Asking[_Point | None]:
        """Run the OWL-QN line search, in which coordinates move only in descent directions and never cross zero."""
        direction = np.where(direction * current.gradient < 0, direction, 0)
        orthant = np.sign(np.where(current.at != 0, current.at, -current.gradient))
        slope = current.gradient @ direction
        step, shrink_factor = (
            (0.5 / np.linalg.norm(current.smooth_gradient), 0.1)
            if is_first
            else (1.0, 0.5)
        )
        for attempt in range(20):
            x = current.at + step * direction
            point = yield from self._evaluate(np.where(np.sign(x) == orthant, x, 0))
            # Match Spark ML, whose first sufficient-decrease check uses the starting point's smooth value.
            value = point.value if attempt else current.smooth_value
            new_slope = point.gradient @ direction
            if (
                value > current.value + _DECREASE * step * slope
                or new_slope > -_CURVATURE * slope
            ):
                step *= shrink_factor
            elif new_slope < _CURVATURE * slope:
                step *= 2.1
            else:
                break
            if not 1e-10 <= step <= 1e10:
                return None
        return point


def _has_converged(points: Sequence[_Point]) -> bool:
    last = points[-1]
    window_max = max(point.smooth_value for point in points[-_CONVERGENCE_WINDOW:])
    stalled = len(points) > _CONVERGENCE_WINDOW and abs(
        last.value - window_max
    ) <= _TOLERANCE * abs(points[0].value)
    return stalled or np.linalg.norm(last.gradient) <= max(
        _TOLERANCE * abs(last.value), 1e-8
    )


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray | None:
    """Return the descent direction from the L-BFGS two-loop recursion, or None if the curvature check fails."""
    direction, alphas = -gradient, []
    if not history:
        return direction
    last_step, last_grad_delta = history[-1]
    if last_step @ last_grad_delta <= 0 or any(
        step @ grad_delta == 0 for step, grad_delta in history
    ):
        return None
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    direction = direction * (
        last_step @ last_grad_delta / (last_grad_delta @ last_grad_delta)
    )
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def _cubic_minimum(left: _Trial, right: _Trial) -> float:
    """Return the step that minimises the cubic interpolant of two trials, clipped to the interval's middle 80%."""
    span = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / span
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = np.nan_to_num(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), nan=0.5
    )
    return right.step - span * np.clip(fraction, 0.1, 0.9)
