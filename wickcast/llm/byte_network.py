"""A convolutional classifier for byte windows: multiple kernel widths, max pooling and softmax.

Convolution over one-hot bytes reduces to a sum of table lookups, one per kernel tap, so the
one-hot input matrix is never materialized.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

KERNEL_WIDTHS = (1, 2, 3, 4)
MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)

# Sized so that a batch's running maxima fit in the CPU cache.
_WINDOWS_PER_BATCH = 512
# Decay rates for Adam's first and second moment estimates (Kingma and Ba, 2015).
_ADAM_BETAS = (0.9, 0.999)


class ByteNetwork(NamedTuple):
    """Model parameters. ``filters`` has axes (tap, byte, filter); taps past a filter's width are zero."""

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.einsum("wf,fc->wc", pooled, self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute mean cross-entropy gradients. Max pooling backpropagates only to the argmax."""
        num_positions = windows.shape[1] - MAX_KERNEL_WIDTH + 1
        activations = sum(
            self.filters[tap][windows[:, tap : tap + num_positions]]
            for tap in range(MAX_KERNEL_WIDTH)
        )
        max_positions = activations.argmax(axis=1)
        pooled = activations.max(axis=1).clip(0)
        grad_logits = self.probabilities(pooled)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.weights.T * (pooled > 0)
        grad_filters = np.zeros_like(self.filters)
        for tap in range(MAX_KERNEL_WIDTH):
            input_bytes = np.take_along_axis(windows, max_positions + tap, axis=1)
            np.add.at(
                grad_filters[tap],
                (input_bytes, np.arange(input_bytes.shape[1])),
                grad_pooled,
            )
        return ByteNetwork(
            grad_filters, pooled.T @ grad_logits, grad_logits.sum(axis=0)
        )

    def classifier(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps windows to class probabilities.

        Precomputed byte-pair tables cover two taps per lookup.
        """
        pair_tables = {
            tap: (self.filters[tap][:, None] + self.filters[tap + 1]).reshape(2**16, -1)
            for tap in range(0, MAX_KERNEL_WIDTH, 2)
        }

        def classify(windows: np.ndarray) -> np.ndarray:
            pooled = np.zeros((len(windows), len(self.weights)), self.filters.dtype)
            for start in range(0, len(windows), _WINDOWS_PER_BATCH):
                rows = slice(start, start + _WINDOWS_PER_BATCH)
                bytes_by_pos = windows[rows].T.astype(np.intp, order="C")
                byte_pairs = bytes_by_pos[:-1] << 8 | bytes_by_pos[1:]
                running_max = pooled[rows]
                for pos in range(windows.shape[1] - MAX_KERNEL_WIDTH + 1):
                    activation = pair_tables[0].take(byte_pairs[pos], axis=0)
                    for tap in range(2, MAX_KERNEL_WIDTH, 2):
                        activation += pair_tables[tap].take(
                            byte_pairs[pos + tap], axis=0
                        )
                    np.maximum(running_max, activation, out=running_max)
            return self.probabilities(pooled)

        return classify


def train_network(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_classes: int,
    filters_per_width: int,
    rng: np.random.Generator,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train a network with one Adam step per ``(windows, labels)`` batch."""
    tap_mask = (
        np.arange(MAX_KERNEL_WIDTH)[:, None]
        < np.repeat(KERNEL_WIDTHS, filters_per_width)
    )[:, None]
    num_filters = tap_mask.shape[-1]
    network = ByteNetwork(
        0.1
        * rng.standard_normal((MAX_KERNEL_WIDTH, 256, num_filters), np.float32)
        * tap_mask,
        0.1 * rng.standard_normal((num_filters, num_classes), np.float32),
        np.zeros(num_classes, np.float32),
    )
    moments = [np.zeros((2, *param.shape), np.float32) for param in network]
    for step, (windows, labels) in enumerate(batches, 1):
        gradients = network.gradients(windows, labels)
        gradients.filters[...] *= tap_mask
        step_size = (
            learning_rate
            * (1 - _ADAM_BETAS[1] ** step) ** 0.5
            / (1 - _ADAM_BETAS[0] ** step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
            second_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
