"""A small convolutional text classifier in numpy: embeddings, filters of several widths, max pooling and softmax.

The language and toxicity models differ only in their tokens, embeddings and pooling (Kim, 2014).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tenura.llm.batches import lengths_to_offsets, concat_ranges

PADDING = 0
TOKENS_AT_ONCE = 4096


class SequenceBatch(NamedTuple):
    """Concatenated token sequences, each left-padded so that no filter window spans two sequences."""

    tokens: np.ndarray
    starts: np.ndarray


class MaxPooling:
    """Global max pooling: each sequence is a single region, and each filter outputs its maximum activation.

    `maxima` has one row per region and one column per filter; `counts` is the number of regions in each sequence.
    """

    features_per_filter = 1

    def regions(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of the pooling regions and the number of regions per sequence."""
        return starts, np.ones_like(sizes)

    def features(self, maxima: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return maxima

    def peak_gradients(
        self, grad_features: np.ndarray, maxima: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        return grad_features


@dataclass(frozen=True)
class RegionalMaxPooling(MaxPooling):
    """Max pooling over regions of length `tokens`. The last region also includes the remainder.

    Each filter outputs the max and the mean of its regional maxima. The max measures signal strength, and the mean
    measures how much of the sequence contains the signal. Any long text has a weak signal somewhere, and only the
    mean distinguishes that from a signal that is present throughout.
    """

    tokens: int
    features_per_filter = 2

    def regions(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.maximum(sizes // self.tokens, 1)
        return (
            np.repeat(starts, counts)
            + concat_ranges(np.zeros_like(counts), counts) * self.tokens,
            counts,
        )

    def features(self, maxima: np.ndarray, counts: np.ndarray) -> np.ndarray:
        offsets = lengths_to_offsets(counts)[:-1]
        return np.hstack(
            [
                np.maximum.reduceat(maxima, offsets),
                np.add.reduceat(maxima, offsets) / counts[:, None],
            ]
        )

    def peak_gradients(
        self, grad_features: np.ndarray, maxima: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        offsets = lengths_to_offsets(counts)[:-1]
        sequence_ids = np.repeat(np.arange(len(counts)), counts)
        grad_max, grad_mean = np.hsplit(grad_features, 2)
        is_max = maxima == np.maximum.reduceat(maxima, offsets)[sequence_ids]
        tie_counts = np.add.reduceat(is_max, offsets, dtype=np.int64)
        return (
            is_max * (grad_max / tie_counts)[sequence_ids]
            + (grad_mean / counts[:, None])[sequence_ids]
        )


class ConvNet:
    """The layers after the embedding layer. Methods take `embeddings`, with one row per token and row 0 as padding."""

    def __init__(
        self,
        dimensions: int,
        widths: Sequence[int],
        filters_per_width: int,
        classes: int,
        rng: np.random.Generator,
        pooling: MaxPooling = MaxPooling(),
    ):
        self.reach, self.pooling = max(widths), pooling
        fan_in = np.repeat(widths, filters_per_width)[:, None] * dimensions
        # All widths share one weight matrix, so narrower filters are masked to zero beyond their width.
        self.visible = (np.arange(self.reach * dimensions) < fan_in).astype(np.float32)
        self.filters = (
            rng.normal(size=self.visible.shape) / np.sqrt(fan_in) * self.visible
        ).astype(np.float32)
        self.filter_bias = np.zeros(len(fan_in), np.float32)
        self.head = rng.normal(
            scale=0.02, size=(len(fan_in) * pooling.features_per_filter, classes)
        ).astype(np.float32)
        self.head_bias = np.zeros(classes, np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.head, self.head_bias]

    def sequences(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> SequenceBatch:
        """Pack the given slices of `tokens` into a padded batch. An empty slice contains only padding."""
        offsets = lengths_to_offsets(lengths + self.reach)
        padded = np.full(offsets[-1] + self.reach, PADDING, np.intp)
        padded[concat_ranges(offsets[:-1] + self.reach - 1, lengths)] = tokens[
            concat_ranges(starts, lengths)
        ]
        return SequenceBatch(padded, offsets[:-1])

    def predict(self, embeddings: np.ndarray, batch: SequenceBatch) -> np.ndarray:
        """Return class probabilities per sequence, convolving in bounded chunks regardless of sequence length."""
        windows = sliding_window_view(batch.tokens, self.reach)
        starts, counts = self._regions(batch)
        pooled = np.full((len(starts), len(self.filters)), -np.inf, np.float32)
        for offset in range(0, len(windows) if len(pooled) else 0, TOKENS_AT_ONCE):
            conv_out = (
                self.filters
                @ _extract_patches(
                    embeddings, windows[offset : offset + TOKENS_AT_ONCE]
                ).T
            )
            first, last = np.searchsorted(starts, [offset + 1, offset + TOKENS_AT_ONCE])
            chunk_regions = slice(first - 1, last)
            maxima = np.maximum.reduceat(
                conv_out, np.maximum(starts[chunk_regions] - offset, 0), axis=1
            )
            pooled[chunk_regions] = np.maximum(pooled[chunk_regions], maxima.T)
        return self._classify(self.pooling.features(self._activated(pooled), counts))

    def gradients(
        self,
        embeddings: np.ndarray,
        batch: SequenceBatch,
        labels: np.ndarray,
        mask: np.ndarray | bool = True,
    ) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients for each array in `weights()`, followed by `embeddings`.

        `mask` is a dropout mask over the pooled features, with one row per sequence.
        """
        windows = sliding_window_view(batch.tokens, self.reach)
        patches = _extract_patches(embeddings, windows)
        conv_out = self.filters @ patches.T
        starts, counts = self._regions(batch)
        max_idx = (
            np.stack(
                [part.argmax(axis=1) for part in np.split(conv_out, starts[1:], axis=1)]
            )
            + starts[:, None]
        )
        maxima = self._activated(conv_out[np.arange(len(self.filters)), max_idx])
        hidden = self.pooling.features(maxima, counts) * mask
        grad_logits = self._classify(hidden)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_conv = self.pooling.peak_gradients(
            grad_logits @ self.head.T * mask, maxima, counts
        ) * (maxima > 0)
        grad_patches = (grad_conv[:, :, None] * self.filters).reshape(
            -1, embeddings.shape[1]
        )
        token_ids = windows[max_idx].ravel()
        grad_embeddings = np.stack(
            [np.bincount(token_ids, grad, len(embeddings)) for grad in grad_patches.T],
            axis=1,
        )
        grad_embeddings[PADDING] = 0
        grad_filters = (
            np.einsum("sf,sfp->fp", grad_conv, patches[max_idx]) * self.visible
        )
        return [
            grad_filters,
            grad_conv.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
            grad_embeddings,
        ]

    def _regions(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        return self.pooling.regions(
            batch.starts, np.diff(batch.starts, append=len(batch.tokens) - self.reach)
        )

    def _activated(self, conv_out: np.ndarray) -> np.ndarray:
        return np.maximum(conv_out + self.filter_bias, 0)

    def _classify(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.head + self.head_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """Adam optimizer that updates a single weight array in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)
        self.steps = 0

    def step(
        self,
        gradient: np.ndarray,
        learning_rate: float,
        rows: np.ndarray | slice = slice(None),
    ) -> None:
        self.steps += 1
        self.mean[rows] = first_moment = 0.9 * self.mean[rows] + 0.1 * gradient
        self.square[rows] = second_moment = (
            0.999 * self.square[rows] + 0.001 * gradient**2
        )
        bias_corrected_rate = (
            learning_rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        self.weights[rows] -= (
            bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
        )


def _extract_patches(embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return embeddings.take(windows, axis=0).reshape(len(windows), -1)
