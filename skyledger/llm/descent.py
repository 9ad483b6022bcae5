"""Gradient descent for small models fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.99


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay from ``rate``, clipping parameters below at ``floor``."""
    params = initial_params
    exp_avg = np.zeros_like(initial_params)
    exp_avg_sq = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        exp_avg += (1 - _MOMENTUM) * (gradient - exp_avg)
        exp_avg_sq += (1 - _MEMORY) * (gradient**2 - exp_avg_sq)
        direction = (
            exp_avg
            / (1 - _MOMENTUM**step)
            / (np.sqrt(exp_avg_sq / (1 - _MEMORY**step)) + 1e-9)
        )
        params = np.maximum(params - rate * (1 - step / (steps + 1)) * direction, floor)
    return params


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))
