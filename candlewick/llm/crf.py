"""A binary linear-chain conditional random field (CRF), vectorised over a batch of chains.

A labelling ``y`` of a chain scores ``sum(y[i] * emissions[i]) + sum(transitions[y[i-1], y[i]])``,
where an item's emission score is a weighted sum of its features. Every pass advances all chains of
a batch together, one position at a time.
"""

from dataclasses import dataclass

import numpy as np

from candlewick.llm.training import Adam, sigmoid
from candlewick.llm.words import lengths_to_offsets

UNLABELLED = -1

# An emission score large enough to dominate all other terms and clamp an item to its known label.
_CLAMPED_LOG_ODDS = 1e3

# Long chains are split for training, since the longest chain determines the cost of every step.
_MAX_TRAINING_CHAIN_LENGTH = 64


class ChainLayout:
    """Indices into a flat array of concatenated chains, split every ``max_length`` items."""

    def __init__(self, lengths: np.ndarray, max_length: int | None = None):
        position = np.arange(lengths.sum()) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        position = position % max_length if max_length else position
        by_position = np.argsort(position, kind="stable")
        # Indices per time step: the second item of every chain, then the third, and so on.
        self.steps = np.split(by_position, np.cumsum(np.bincount(position))[:-1])[1:]
        self.followers = np.flatnonzero(position > 0)


def _compute_message(
    log_odds: np.ndarray, transitions: np.ndarray, combine=np.logaddexp
) -> np.ndarray:
    """Compute the log-odds message that each item passes to its neighbour."""
    scores = combine(transitions[0], log_odds[:, None] + transitions[1])
    return scores[:, 1] - scores[:, 0]


def _forward(
    emissions, transitions, layout: ChainLayout, combine=np.logaddexp
) -> np.ndarray:
    forward = emissions.copy()
    for indices in layout.steps:
        forward[indices] += _compute_message(forward[indices - 1], transitions, combine)
    return forward


def _backward(emissions, transitions, layout: ChainLayout) -> np.ndarray:
    backward = emissions.copy()
    for indices in reversed(layout.steps):
        backward[indices - 1] += _compute_message(backward[indices], transitions.T)
    return backward


def _compute_marginals(
    emissions, transitions, layout: ChainLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of label 1, and the expected transition counts."""
    forward = _forward(emissions, transitions, layout)
    backward = _backward(emissions, transitions, layout)
    marginals = sigmoid(forward + backward - emissions)
    prev_probs = marginals[layout.followers - 1]
    prev_probs = np.stack([1 - prev_probs, prev_probs])
    transition_diff = transitions[:, 1:] - transitions[:, :1]
    counts_to_one = (
        prev_probs * sigmoid(transition_diff + backward[layout.followers])
    ).sum(axis=1)
    return marginals, np.column_stack(
        [prev_probs.sum(axis=1) - counts_to_one, counts_to_one]
    )


@dataclass(frozen=True)
class LinearChainCrf:
    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return np.einsum("if,f->i", features, self.weights)

    def marginals(self, features: np.ndarray, layout: ChainLayout) -> np.ndarray:
        """Return each item's probability of label 1, using the forward-backward algorithm."""
        return _compute_marginals(self.evidence(features), self.transitions, layout)[0]

    def decode(self, features: np.ndarray, layout: ChainLayout) -> np.ndarray:
        """Return each chain's most likely labelling by Viterbi decoding. Ties go to label 1."""
        scores = _forward(self.evidence(features), self.transitions, layout, np.maximum)
        labels = (scores >= 0).astype(np.intp)
        transition_diff = self.transitions[1] - self.transitions[0]
        for indices in reversed(layout.steps):
            labels[indices - 1] = (
                scores[indices - 1] + transition_diff[labels[indices]] >= 0
            )
        return labels == 1

    def gradients(
        self, features, layout: ChainLayout, labels
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood gradients, marginalising over unlabelled items."""
        emissions = self.evidence(features)
        clamped = np.where(
            labels == UNLABELLED, emissions, _CLAMPED_LOG_ODDS * (2 * labels - 1)
        )
        probs, counts = _compute_marginals(emissions, self.transitions, layout)
        clamped_probs, clamped_counts = _compute_marginals(
            clamped, self.transitions, layout
        )
        return (
            np.einsum("if,i->f", features, probs - clamped_probs),
            counts - clamped_counts,
        )


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    steps: int = 120,
) -> LinearChainCrf:
    """Maximise the log-likelihood of the known labels, with L2 regularisation strength ``penalty``.

    Without any labels all weights stay zero, which makes both labels equally likely.
    """
    layout = ChainLayout(lengths, _MAX_TRAINING_CHAIN_LENGTH)
    model = LinearChainCrf(np.zeros(features.shape[1]), np.zeros((2, 2)))
    optimiser = Adam([model.weights, model.transitions], rate=0.3)
    for _ in range(steps):
        grads_and_params = zip(
            model.gradients(features, layout, labels), optimiser.parameters
        )
        optimiser.step([grad + penalty * param for grad, param in grads_and_params])
    return model
