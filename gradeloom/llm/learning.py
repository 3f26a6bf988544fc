"""Numerical utilities shared by the two small neural networks."""

import math
from collections import defaultdict
from collections.abc import Hashable, Sequence

import numpy as np

# Prevents the moments of a parameter with zero gradient from decaying to slow subnormal values and then to zero.
EPSILON = 1e-18
CACHE_LINE = 64


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert logits to probabilities in place."""
    logits -= logits.max(axis, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis, keepdims=True)
    return logits


class ScratchBuffers:
    """Reusable arrays with cache-line alignment, which NumPy lacks. Each is valid until its name is reused."""

    def __init__(self, dtype: np.dtype):
        self._dtype = dtype
        self._memory = {}
        self._views = defaultdict(dict)

    def empty(self, name: Hashable, shape: tuple[int, ...]) -> np.ndarray:
        views = self._views[name]
        if shape not in views:
            n_bytes = math.prod(shape) * self._dtype.itemsize
            if len(self._memory.get(name, ())) <= n_bytes:
                buffer = np.empty(n_bytes + CACHE_LINE, np.uint8)
                self._memory[name] = buffer[-buffer.ctypes.data % CACHE_LINE :]
                views.clear()
            views[shape] = np.ndarray(shape, self._dtype, self._memory[name])
        return views[shape]

    def copy(self, name: Hashable, array: np.ndarray) -> np.ndarray:
        out = self.empty(name, array.shape)
        out[...] = array
        return out

    def product(
        self, name: Hashable, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return np.matmul(
            left, right, self.empty(name, left.shape[:-1] + right.shape[-1:])
        )

    def rows(
        self, name: Hashable, table: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Gather rows of `table` by index. Indices past the end are clipped to the last row."""
        return table.take(
            indices, 0, self.empty(name, indices.shape + table.shape[1:]), "clip"
        )


class Adam:
    """Adam optimiser (Kingma and Ba 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        # Moments are stored as decayed sums, so normalisation and bias correction are applied to the step size.
        rate *= 0.1 / (1 - 0.9**self._steps) / (0.01 / (1 - 0.99**self._steps)) ** 0.5
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment *= 0.9
            first_moment += gradient + EPSILON
            second_moment *= 0.99
            second_moment += gradient * gradient + EPSILON
            update = first_moment / np.sqrt(second_moment)
            update *= rate
            parameter -= update
