"""Gradient descent for the small classifiers."""

from collections.abc import Mapping

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam (Kingma and Ba) with linear learning rate decay to zero. Updates ``weights`` in place."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], learning_rate: float, n_steps: int
    ):
        self._weights = weights
        self._rate = learning_rate
        self._n_steps = n_steps
        self._step = 0
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def descend(self, gradients: Mapping[str, np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._step / self._n_steps)
        self._step += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._step)
            second_moment = self._squares[name] / (1 - 0.99**self._step)
            self._weights[name][...] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
