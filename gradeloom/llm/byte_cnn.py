"""A CNN classifier for fixed-length byte windows (based on Kim 2014)."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gradeloom.llm.learning import Adam, softmax

PADDING = 256
EMBEDDING_SIZE = 6
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
WIDEST = max(FILTER_WIDTHS)
# Small enough for the activations to fit in the CPU cache.
BATCH_WINDOWS = 32
# All filters share one matrix; narrower filters are zero-padded to the maximum width.
FILTER_MASK = np.arange(WIDEST).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)


@dataclass
class ByteNetwork:
    """A CNN with byte embeddings, filters of several widths, ReLU, global max pooling and a softmax output."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        n_filters = FILTER_MASK.shape[1]
        params = (
            rng.normal(0, 1, (PADDING + 1, EMBEDDING_SIZE)),
            rng.normal(0, 1, FILTER_MASK.shape)
            * FILTER_MASK
            / np.sqrt(FILTER_MASK.sum(0)),
            np.zeros(n_filters),
            rng.normal(0, 0.05, (n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    @classmethod
    def fit(
        cls, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
    ) -> "ByteNetwork":
        """Train on zero-based labels using class-balanced sampling."""
        rng = np.random.default_rng(seed)
        class_sizes = np.bincount(labels)
        network = cls.untrained(len(class_sizes), rng)
        optimiser = Adam(network.parameters())
        batches = rng.choice(
            len(labels),
            (steps, BATCH_WINDOWS),
            p=1 / class_sizes[labels] / len(class_sizes),
        )
        for step, batch in enumerate(batches):
            optimiser.step(
                network.gradients(windows[batch], labels[batch]),
                rate=0.02 * (1 - step / steps),
            )
        return network

    def parameters(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            self._convolve(windows[batch])[1].max(0, out=pooled[batch])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients in `parameters` order. Only each filter's argmax position contributes."""
        patches, feature_maps = self._convolve(windows)
        rows = np.arange(len(windows))[:, None]
        max_positions = feature_maps.argmax(0)
        features, d_logits = self._classify(feature_maps.max(0))
        d_logits[rows[:, 0], labels] -= 1
        d_logits /= len(windows)

        d_pooled = (d_logits @ self.output.T) * (features > 0)
        d_filters = (
            np.einsum("wfp,wf->pf", patches[max_positions, rows], d_pooled)
            * FILTER_MASK
        )
        d_patches = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        byte_ids = windows[
            rows[:, :, None], max_positions[:, :, None] + np.arange(WIDEST)
        ].ravel()
        d_embedding = np.column_stack(
            [np.bincount(byte_ids, column, PADDING + 1) for column in d_patches.T]
        )
        return [
            d_embedding,
            d_filters,
            d_pooled.sum(0),
            features.T @ d_logits,
            d_logits.sum(0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, both indexed by (position, window)."""
        embedded = self.embedding.take(windows, 0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ].swapaxes(0, 1)
        return patches, (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, softmax(features @ self.output + self.output_bias)
