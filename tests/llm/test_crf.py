"""Tests for the linear-chain CRF against brute-force enumeration of label sequences."""

from itertools import pairwise, product

import numpy as np
import pytest

from candlewick.llm.crf import UNLABELLED, LinearChainCrf, ChainLayout, fit_crf
from candlewick.llm.words import lengths_to_offsets

LENGTHS = np.array([3, 0, 1, 6, 2, 0])


@pytest.fixture(params=range(5))
def case(request):
    rng = np.random.default_rng(request.param)
    model = LinearChainCrf(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    return (
        model,
        rng.normal(size=(LENGTHS.sum(), 3)),
        rng.integers(-1, 2, LENGTHS.sum()),
    )


def enumerate_labellings(model, features):
    """Yield each non-empty chain's item slice, possible label sequences and their probabilities."""
    for start, end in pairwise(lengths_to_offsets(LENGTHS[LENGTHS > 0])):
        paths = np.array(list(product((0, 1), repeat=end - start)))
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = np.exp(
            paths @ features[start:end] @ model.weights + transition_scores
        )
        yield slice(start, end), paths, weights / weights.sum()


def test_marginals_and_decoding_match_brute_force(case):
    model, features, _ = case
    marginals = model.marginals(features, ChainLayout(LENGTHS))
    decoded = model.decode(features, ChainLayout(LENGTHS))
    for chain, paths, probabilities in enumerate_labellings(model, features):
        np.testing.assert_allclose(marginals[chain], probabilities @ paths, atol=1e-12)
        assert decoded[chain].tolist() == paths[probabilities.argmax()].tolist()


def test_gradients_with_partial_labels(case):
    model, features, labels = case

    def compute_loss():
        return -sum(
            np.log(
                p[
                    ((paths == labels[chain]) | (labels[chain] == UNLABELLED)).all(
                        axis=1
                    )
                ].sum()
            )
            for chain, paths, p in enumerate_labellings(model, features)
        )

    gradients = model.gradients(features, ChainLayout(LENGTHS), labels)
    for param, gradient in zip((model.weights, model.transitions), gradients):
        for index in np.ndindex(param.shape):
            loss_before = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learned_transitions_outperform_per_item_baseline():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.integers(2, size=200), 10)
    features = np.column_stack(
        [np.ones(2000), 2 * labels - 1 + 1.2 * rng.normal(size=2000)]
    )
    layout = ChainLayout(np.array([1000]))
    model = fit_crf(features[:1000], np.array([1000]), labels[:1000], penalty=0.1)
    baseline_accuracy = ((features[1000:, 1] > 0) == labels[1000:]).mean()
    assert (
        model.decode(features[1000:], layout) == labels[1000:]
    ).mean() > baseline_accuracy + 0.08
