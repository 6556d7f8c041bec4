"""The Adam optimiser (Kingma and Ba, 2015), used to fit small models on a sample."""

from collections.abc import Callable, Sequence

import numpy as np


def minimise(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update ``weights`` in place, decaying the learning rate to zero over the second half."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate * min(1, 2 * (1 - (step - 1) / num_steps)) / (1 - 0.9**step)
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(weights, grad_fn(), moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                step_size * exp_avg / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
