"""A small CNN classifier for byte windows: embedding, multi-width convolution, max pooling and softmax."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from peerlens.llm.texts import SPACE

_INFERENCE_BATCH_SIZE = 32
_TRAIN_BATCH_SIZE = 96
_LEARNING_RATE = 0.02
_MIN_CROP_BYTES = 4


class ByteNetwork(NamedTuple):
    """Model weights. Filters of all widths share one matrix and are zero-padded to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            self._convolve(self._grams(windows[batch])).max(axis=0, out=pooled[batch])
        return self._classify(np.maximum(pooled + self.filter_bias, 0))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array.

        Gradients flow only through the positions selected by max pooling.
        """
        rows = np.arange(len(windows))
        ngrams = self._grams(windows)
        feature_maps = self._convolve(ngrams)
        pooled_ngrams = ngrams[feature_maps.argmax(axis=0), rows[:, None]]
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

        grad_logits = self._classify(hidden)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        grad_filters = np.einsum(
            "nfk,nf->kf",
            self.embedding[pooled_ngrams].reshape(*hidden.shape, -1),
            grad_pooled,
        )
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, self.embedding.shape[1]
        )
        grad_embedding = np.stack(
            [
                np.bincount(pooled_ngrams.ravel(), dim_grad, 256)
                for dim_grad in grad_patches.T
            ],
            axis=1,
        )
        return (
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _grams(self, windows: np.ndarray) -> np.ndarray:
        """Extract byte n-grams of the maximum filter width, indexed by position, window and kernel offset."""
        max_width = len(self.filters) // self.embedding.shape[1]
        padded = np.full(
            (windows.shape[1] + max_width - 1, len(windows)), SPACE, np.uint8
        )
        padded[max_width // 2 :][: windows.shape[1]] = windows.T
        return sliding_window_view(padded, max_width, axis=0)

    def _convolve(self, ngrams: np.ndarray) -> np.ndarray:
        patches = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (patches @ self.filters).reshape(*ngrams.shape[:2], -1)

    def _classify(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    """Extract slices of ``data`` as rows of ``window_size`` bytes, right-padded with spaces."""
    windows = sliding_window_view(
        np.concatenate([data, np.full(window_size, SPACE, np.uint8)]), window_size
    )[starts]
    needs_padding = lengths < window_size
    windows[needs_padding] = np.where(
        np.arange(window_size) < lengths[needs_padding, None],
        windows[needs_padding],
        SPACE,
    )
    return windows


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    *,
    widths: Sequence[int],
    filters_per_width: int,
    steps: int,
    embedding_size: int = 8,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam on random mini-batches. Half the windows are cropped so the model also handles short texts."""
    rng = np.random.default_rng(seed)
    filter_mask = np.repeat(np.arange(max(widths)), embedding_size)[
        :, None
    ] < np.repeat(widths, filters_per_width)
    num_filters = filter_mask.shape[1]
    num_classes = labels.max() + 1
    network = ByteNetwork(
        rng.normal(0, 1, (256, embedding_size)).astype(np.float32),
        (
            rng.normal(0, 1, filter_mask.shape)
            * filter_mask
            / np.sqrt(filter_mask.sum(axis=0))
        ).astype(np.float32),
        np.zeros(num_filters, np.float32),
        rng.normal(0, 0.05, (num_filters, num_classes)).astype(np.float32),
        np.zeros(num_classes, np.float32),
    )
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    window_size = windows.shape[1]
    for step in range(1, steps + 1):
        batch = rng.integers(len(windows), size=_TRAIN_BATCH_SIZE)
        crop_lengths = _MIN_CROP_BYTES * (window_size / _MIN_CROP_BYTES) ** rng.uniform(
            0, 2, (_TRAIN_BATCH_SIZE, 1)
        )
        gradients = network.gradients(
            np.where(np.arange(window_size) < crop_lengths, windows[batch], SPACE),
            labels[batch],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        network.filters[~filter_mask] = 0
    return network
