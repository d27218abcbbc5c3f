"""Gradient descent for small models fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class AdamOptimizer:
    """Adam (Kingma and Ba, ICLR 2015). Updates ``weights`` in place; ``rate`` decays linearly to 0 over ``steps``."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float, steps: int):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._rate = rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update, given one gradient per weight array."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._taken)
                / (np.sqrt(second_moment / (1 - 0.99**self._taken)) + 1e-8)
            )
