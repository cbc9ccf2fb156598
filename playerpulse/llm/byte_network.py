"""A byte-level CNN text classifier over fixed-length windows (Kim, 2014, with bytes in place of words)."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 120
FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_SIZE = 8

# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """A CNN with byte embeddings, one filter bank per width, global max pooling and a softmax output layer."""

    embedding: np.ndarray
    filter_banks: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out)).astype(np.float32)

        return cls(
            embedding=rng.normal(0, 0.3, (256, EMBEDDING_SIZE)).astype(np.float32),
            filter_banks=[
                init_weights(width * EMBEDDING_SIZE, filters_per_width)
                for width in FILTER_WIDTHS
            ],
            output=init_weights(len(FILTER_WIDTHS) * filters_per_width, n_classes),
            bias=np.zeros(n_classes, np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filter_banks, self.output, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        banks = zip(self._patches(windows), self.filter_banks, strict=True)
        return self._softmax(
            np.hstack([(patches @ filters).max(axis=0) for patches, filters in banks])
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``parameters``.

        Max pooling backpropagates through the argmax positions only.
        """
        rows = np.arange(len(windows))[:, None]
        banks = list(zip(self._patches(windows), self.filter_banks, strict=True))
        activations = [patches @ filters for patches, filters in banks]
        pooled = np.hstack([activation.max(axis=0) for activation in activations])
        d_logits = self._softmax(pooled)
        d_logits[rows[:, 0], labels] -= 1
        d_logits /= len(windows)

        d_embedding = np.zeros(self.embedding.size)
        d_filters = []
        d_pooled = np.hsplit(d_logits @ self.output.T, len(banks))
        for width, (patches, filters), activation, grad in zip(
            FILTER_WIDTHS, banks, activations, d_pooled, strict=True
        ):
            max_indices = activation.argmax(axis=0)
            d_filters.append(np.einsum("wf,wfk->kf", grad, patches[max_indices, rows]))
            patch_bytes = windows[
                rows[..., None], max_indices[..., None] + np.arange(width)
            ].astype(np.int64)
            flat_indices = patch_bytes[..., None] * EMBEDDING_SIZE + np.arange(
                EMBEDDING_SIZE
            )
            d_embedding += np.bincount(
                flat_indices.ravel(),
                (grad[..., None] * filters.T).ravel(),
                d_embedding.size,
            )
        return [
            d_embedding.reshape(self.embedding.shape),
            *d_filters,
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one view of the embedded bytes per filter width, with shape (position, window, filter input)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        return [
            sliding_window_view(embedded, width * EMBEDDING_SIZE, axis=1)[
                :, ::EMBEDDING_SIZE
            ].swapaxes(0, 1)
            for width in FILTER_WIDTHS
        ]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the windows with all bytes past the given lengths replaced by padding."""
    return np.where(np.arange(WINDOW_BYTES) < lengths[:, None], windows, PADDING)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train with Adam on mini-batches. Windows are randomly truncated so the model also handles short texts."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(labels.max() + 1, filters_per_width, rng)
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters()
    ]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=_BATCH_WINDOWS)
        lengths = np.exp(
            rng.uniform(np.log(6), np.log(4 * WINDOW_BYTES), _BATCH_WINDOWS)
        )
        gradients = network.gradients(
            pad_windows(windows[batch_indices], lengths), labels[batch_indices]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network.parameters(), gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
