"""Flat weight storage for small networks, and the Adam optimizer (Kingma and Ba, 2015)."""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import prod

import numpy as np

MOMENTUM = 0.9
SQUARES_MOMENTUM = 0.99
EPSILON = 1e-6


@dataclass(frozen=True)
class Weights:
    """Named array views into a single ``flat`` vector, which is used for optimizer updates and averaging."""

    flat: np.ndarray
    layout: dict[str, tuple[int, tuple[int, ...]]]

    @classmethod
    def of(cls, **arrays: np.ndarray) -> Weights:
        """Build weights from float32 copies of the named arrays."""
        starts = np.cumsum([0, *(array.size for array in arrays.values())]).tolist()
        flat = np.concatenate(
            [array.ravel() for array in arrays.values()], dtype=np.float32
        )
        return cls(
            flat,
            {
                name: (start, array.shape)
                for start, (name, array) in zip(starts, arrays.items())
            },
        )

    def __getitem__(self, name: str) -> np.ndarray:
        start, shape = self.layout[name]
        return self.flat[start : start + prod(shape)].reshape(shape)

    def holding(self, flat: np.ndarray) -> Weights:
        """Return weights with the same layout, backed by ``flat``."""
        return replace(self, flat=flat)


class Adam:
    """Adam optimizer that updates ``weights`` in place from its ``gradient`` buffer."""

    def __init__(self, weights: Weights):
        self._values = weights.flat
        self._mean = np.zeros_like(weights.flat)
        self._squares = np.zeros_like(weights.flat)
        self._steps = 0
        self.gradient = weights.holding(np.zeros_like(weights.flat))

    def step(self, learning_rate: float) -> None:
        """Apply one update step and zero the gradient."""
        gradient = self.gradient.flat
        self._steps += 1
        # A tiny offset keeps the moments of zero-gradient weights from decaying into subnormal floats, which are slow.
        gradient += 1e-15
        self._mean *= MOMENTUM
        self._mean += gradient
        self._squares *= SQUARES_MOMENTUM
        self._squares += np.square(gradient, out=gradient)
        # Both moments are stored as unnormalized decaying sums, so bias correction uses the sums of the decay weights.
        mean_correction = (1 - MOMENTUM**self._steps) / (1 - MOMENTUM)
        rms_correction = (
            (1 - SQUARES_MOMENTUM**self._steps) / (1 - SQUARES_MOMENTUM)
        ) ** 0.5
        np.sqrt(self._squares, out=gradient)
        gradient += EPSILON * rms_correction
        np.divide(self._mean, gradient, out=gradient)
        gradient *= learning_rate * rms_correction / mean_correction
        self._values -= gradient
        gradient.fill(0)
