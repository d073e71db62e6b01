"""Newton's method for objectives where each evaluation costs a pass over the data."""

from collections.abc import Callable, Generator, Mapping
from typing import NamedTuple

import numpy as np

from clutchwork.models.likelihoods import Derivatives

_MAX_STEP_SIZE = 4.0
_ROUNDOFF_TOLERANCE = 1e-13
# Conjugate gradient stops once the squared preconditioned residual norm falls to this fraction of its initial value.
_RELATIVE_RESIDUAL_TOLERANCE = 1e-4


class OptimisationResult(NamedTuple):
    """Final estimates, objective value and convergence status of a maximisation."""

    estimates: np.ndarray
    objective: float
    passes: int
    converged: bool


def newton_step(
    score: np.ndarray, curvature: np.ndarray, max_step: float = _MAX_STEP_SIZE
) -> np.ndarray:
    """Return an ascent step, even where the objective is flat or convex, scaled so no component exceeds `max_step`."""
    scale = np.sqrt(np.maximum(np.abs(np.diag(curvature)), 1e-12))
    eigenvalues, eigenvectors = np.linalg.eigh(curvature / np.outer(scale, scale))
    step = (
        eigenvectors
        @ (eigenvectors.T @ (score / scale) / np.maximum(np.abs(eigenvalues), 1e-10))
        / scale
    )
    return step * max_step / np.abs(step).max(initial=max_step)


def maximise(
    evaluate: Callable[[np.ndarray], Derivatives],
    start: np.ndarray,
    lower: np.ndarray | float = -np.inf,
    upper: np.ndarray | float = np.inf,
    tolerance: float = 1e-7,
    max_passes: int = 200,
) -> OptimisationResult:
    """Maximise from `start`, within bounds, until the predicted gain is within `tolerance`. Backtracks by step halving."""
    options = lower, upper, tolerance, max_passes
    return maximise_batched(
        lambda points: {0: evaluate(points[0])}, {0: start}, *options
    )[0]


def maximise_batched(
    evaluate: Callable[[dict], Mapping],
    starts: Mapping,
    lower: np.ndarray | float = -np.inf,
    upper: np.ndarray | float = np.inf,
    tolerance: float = 1e-7,
    max_passes: int = 200,
) -> dict:
    """Run `maximise` on several named objectives. `evaluate` receives the next point of each unfinished one."""
    solvers = {
        name: _iterate_newton(start, lower, upper, tolerance, max_passes)
        for name, start in starts.items()
    }
    points = {name: next(solver) for name, solver in solvers.items()}
    results = {}
    while points:
        for name, derivatives in evaluate(dict(points)).items():
            try:
                points[name] = solvers[name].send(derivatives)
            except StopIteration as stop:
                results[name] = stop.value
                del points[name]
    return results


def _iterate_newton(
    start: np.ndarray,
    lower: np.ndarray | float,
    upper: np.ndarray | float,
    tolerance: float,
    max_passes: int,
) -> Generator[np.ndarray, Derivatives, OptimisationResult]:
    """Yield each point to evaluate, and receive its derivatives through `send`."""
    estimates, step = start, None
    current = yield start
    for passes in range(1, max_passes):
        roundoff = _ROUNDOFF_TOLERANCE * abs(current.value)
        if step is None:
            free_mask = np.where(
                current.score < 0, estimates > lower, estimates < upper
            )
            step = np.zeros_like(estimates)
            step[free_mask] = newton_step(
                current.score[free_mask],
                current.curvature[np.ix_(free_mask, free_mask)],
            )
            predicted_gain = current.score @ step / 2
            if predicted_gain <= tolerance:
                return OptimisationResult(
                    np.clip(estimates + step, lower, upper),
                    float(current.value + predicted_gain),
                    passes,
                    True,
                )
        candidate = np.clip(estimates + step, lower, upper)
        trial = yield candidate
        if (
            trial.value >= current.value - roundoff
            and np.isfinite(trial.curvature).all()
        ):
            estimates, current, step = candidate, trial, None
        else:
            step = step / 2
    return OptimisationResult(estimates, float(current.value), max_passes, False)


def maximise_hessian_free(
    evaluate: Callable[[np.ndarray], Derivatives],
    apply_curvature: Callable[[np.ndarray, np.ndarray], np.ndarray],
    start: np.ndarray,
    tolerance: np.ndarray,
    max_passes: int = 2000,
) -> OptimisationResult:
    """Maximise a high-dimensional concave objective until each score component is within its `tolerance`.

    `evaluate` returns only a positive estimate of the curvature's diagonal, used as the preconditioner, and
    `apply_curvature(estimates, direction)` returns the negative Hessian-vector product. Newton steps are solved
    by conjugate gradient, so only vectors are held in memory.
    """
    estimates = start
    current = evaluate(start)
    passes = 1
    while (np.abs(current.score) > tolerance).any():
        if passes >= max_passes:
            return OptimisationResult(estimates, float(current.value), passes, False)
        step = np.zeros_like(start)
        residual = current.score
        direction = current.score / current.curvature
        sq_norm = initial_sq_norm = residual @ direction
        while (
            sq_norm > _RELATIVE_RESIDUAL_TOLERANCE * initial_sq_norm
            and np.abs(step).max() < _MAX_STEP_SIZE
            and passes < max_passes
        ):
            product = (
                apply_curvature(estimates, direction)
                + _ROUNDOFF_TOLERANCE * current.curvature * direction
            )
            passes = passes + 1
            step_size = sq_norm / (direction @ product)
            step = step + step_size * direction
            residual = residual - step_size * product
            previous_sq_norm = sq_norm
            sq_norm = residual @ (residual / current.curvature)
            direction = (
                residual / current.curvature + sq_norm / previous_sq_norm * direction
            )
        step *= _MAX_STEP_SIZE / np.abs(step).max(initial=_MAX_STEP_SIZE)
        while passes < max_passes:
            trial = evaluate(estimates + step)
            passes = passes + 1
            if trial.value >= current.value - _ROUNDOFF_TOLERANCE * abs(current.value):
                estimates, current = estimates + step, trial
                break
            step /= 2
    return OptimisationResult(estimates, float(current.value), passes, True)
