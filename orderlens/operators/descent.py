"""L-BFGS optimization for iterative fits with a caller-supplied loss and gradient."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np

HISTORY_SIZE = 20
SUFFICIENT_DECREASE = 1e-4


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    tolerance: float,
    max_iterations: int = 1000,
) -> np.ndarray:
    """Run L-BFGS until the gradient norm is at most `tolerance` times its initial value."""
    point, (loss, gradient) = initial_point, objective(initial_point)
    target_norm = tolerance * np.linalg.norm(gradient)
    history = deque(maxlen=HISTORY_SIZE)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    step = -scale * gradient
    for _ in range(max_iterations):
        if np.linalg.norm(gradient) <= target_norm:
            return point
        new_loss, new_gradient = objective(point + step)
        if not new_loss <= loss + SUFFICIENT_DECREASE * (gradient @ step):
            step = step / 4
            continue
        if step @ (gradient_delta := new_gradient - gradient) > 0:
            history.append((step, gradient_delta))
            scale = (step @ gradient_delta) / (gradient_delta @ gradient_delta)
        point = point + step
        loss = new_loss
        gradient = new_gradient
        step = quasi_newton_step(gradient, history, lambda vector: scale * vector)
    raise ConvergenceError(
        f"The gradient is still {np.linalg.norm(gradient):.3g}, above {target_norm:.3g}."
    )


def quasi_newton_step(
    gradient: np.ndarray,
    history: Iterable[tuple[np.ndarray, np.ndarray]],
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute the L-BFGS step by two-loop recursion over past (step, gradient delta) pairs.

    `precondition` applies the initial inverse Hessian approximation.
    """
    step = -gradient
    newest_first = list(history)[::-1]
    alphas = []
    for past_step, gradient_delta in newest_first:
        alphas.append(past_step @ step / (past_step @ gradient_delta))
        step = step - alphas[-1] * gradient_delta
    step = precondition(step)
    for (past_step, gradient_delta), alpha in zip(newest_first[::-1], alphas[::-1]):
        step = (
            step
            + (alpha - gradient_delta @ step / (past_step @ gradient_delta)) * past_step
        )
    return step
