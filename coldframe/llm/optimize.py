"""Numerical optimization for fitting the classifiers' small, differentiable models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8
_MIN_STEP_SIZE = 1e-12


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize with L-BFGS. ``objective`` returns ``(loss, gradient)``; ``tolerance`` is a relative loss decrease."""
    loss, gradient = objective(params)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while not (trial := objective(params + step_size * direction))[
            0
        ] <= loss + 1e-4 * step_size * (gradient @ direction):
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return params
        param_delta = step_size * direction
        grad_delta = trial[1] - gradient
        improvement = loss - trial[0]
        params, (loss, gradient) = params + param_delta, trial
        if improvement <= tolerance * abs(loss):
            break
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta, param_delta @ grad_delta))
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent updates (two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for param_delta, grad_delta, curvature in reversed(history):
        alphas.append(param_delta @ result / curvature)
        result -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    result *= curvature / (grad_delta @ grad_delta)
    for param_delta, grad_delta, curvature in history:
        result += (alphas.pop() - grad_delta @ result / curvature) * param_delta
    return result
