"""Gradient descent for small models trained in NumPy."""

from collections.abc import Mapping

import numpy as np


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay. Updates the parameter arrays in place."""

    def __init__(
        self, parameters: Mapping[str, np.ndarray], rate: float, decay: float = 0.0
    ) -> None:
        self.parameters = parameters
        self._rate = rate
        self._decay = decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *param.shape), param.dtype)
            for name, param in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            param, (first_moment, second_moment) = (
                self.parameters[name],
                self._moments[name],
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-4)
            )
            param -= self._rate * (direction + self._decay * param)
