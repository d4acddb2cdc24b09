"""A small character-level CNN: embedding, convolution, ReLU, pooling and two dense layers."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from candlewick.llm.training import Adam, sigmoid

VOCAB_SIZE = 256

_EMBEDDING = 8
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 16
_TRAINING_BATCH, _SCORING_BATCH = 32, 256


class CharCnn(NamedTuple):
    """Maps character ids to logits. Max pooling captures keywords, mean pooling overall style."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, char_classes: np.ndarray) -> "CharCnn":
        """Initialise randomly, with similar embeddings within a character class, such as digits."""

        def init_layer(fan_in: int, *out_dims: int) -> list[np.ndarray]:
            return [
                rng.normal(0, fan_in**-0.5, (fan_in, *out_dims)),
                np.zeros(out_dims),
            ]

        class_embeddings, noise = rng.normal(size=(2, VOCAB_SIZE, _EMBEDDING))
        params = [
            class_embeddings[char_classes] + 0.4 * noise,
            *init_layer(_KERNEL * _EMBEDDING, _FILTERS),
            *init_layer(2 * _FILTERS, _HIDDEN),
            *init_layer(_HIDDEN),
        ]
        return cls(*(param.astype(np.float32) for param in params))

    def _layers(self, char_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self.embedding.take(char_ids, axis=0).reshape(len(char_ids), -1)
        windows = sliding_window_view(embedded, _KERNEL * _EMBEDDING, axis=1)
        patches = windows[:, ::_EMBEDDING].copy()
        conv = np.maximum(patches @ self.filters + self.filter_bias, 0)
        pooled = np.hstack([conv.max(axis=1), conv.mean(axis=1)])
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return patches, conv, pooled, hidden, hidden @ self.output + self.output_bias

    def log_odds(self, char_ids: np.ndarray) -> np.ndarray:
        starts = range(0, len(char_ids), _SCORING_BATCH)
        logits = (
            self._layers(char_ids[start : start + _SCORING_BATCH])[-1]
            for start in starts
        )
        return np.concatenate([np.zeros(0), *logits])

    def gradients(self, char_ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation."""
        patches, conv, pooled, hidden, logits = self._layers(char_ids)
        n_positions = conv.shape[1]
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.output) * (1 - hidden**2)
        d_max, d_mean = np.hsplit(d_hidden @ self.hidden.T, 2)

        d_conv = np.repeat(d_mean[:, None] / n_positions, n_positions, axis=1)
        d_conv[
            np.arange(len(conv))[:, None], conv.argmax(axis=1), np.arange(_FILTERS)
        ] += d_max
        d_conv *= conv > 0

        d_embedded = np.zeros((*char_ids.shape, _EMBEDDING), conv.dtype)
        for offset, filters in enumerate(np.split(self.filters, _KERNEL)):
            d_embedded[:, offset : offset + n_positions] += d_conv @ filters.T
        columns = d_embedded.reshape(-1, _EMBEDDING).T
        return [
            np.column_stack(
                [np.bincount(char_ids.ravel(), col, VOCAB_SIZE) for col in columns]
            ),
            (patches.transpose(0, 2, 1) @ d_conv).sum(axis=0),
            d_conv.sum(axis=(0, 1)),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(),
        ]


def train_network(
    char_ids: np.ndarray,
    labels: np.ndarray,
    char_classes: np.ndarray,
    steps: int,
    seed: int = 0,
) -> CharCnn:
    """Fit boolean ``labels`` on ``steps`` random mini-batches, with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    model = CharCnn.untrained(rng, char_classes)
    optimiser = Adam(model, rate=0.0)
    for step in range(steps):
        batch = rng.integers(len(char_ids), size=_TRAINING_BATCH)
        optimiser.rate = 0.015 * (1 - step / steps)
        optimiser.step(model.gradients(char_ids[batch], labels[batch]))
    return model
