"""Tests for the linear-chain CRF against brute-force enumeration of all label sequences."""

from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm.crf import UNKNOWN, ChainModel

BOUNDS = np.array([0, 0, 1, 7, 7, 10, 12])


def enumerate_labellings(model, features):
    """Return all label sequences for one chain and their probabilities."""
    labels = np.array(list(product((0, 1), repeat=len(features))))
    transition_scores = model.transitions[labels[:, :-1], labels[:, 1:]].sum(axis=1)
    weights = np.exp(labels @ features @ model.weights + transition_scores)
    return labels, weights / weights.sum()


def chain_slices():
    return [slice(start, stop) for start, stop in pairwise(BOUNDS) if start < stop]


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_brute_force(seed):
    sample_normal = np.random.default_rng(seed).normal
    model = ChainModel(sample_normal(size=3), 2 * sample_normal(size=(2, 2)))
    features = sample_normal(size=(12, 3))
    best_labels = model.viterbi(features, BOUNDS)
    marginals = model.marginals(features, BOUNDS)
    for chain in chain_slices():
        labels, probabilities = enumerate_labellings(model, features[chain])
        assert best_labels[chain].tolist() == labels[probabilities.argmax()].tolist()
        assert marginals[chain] == pytest.approx(probabilities @ labels)


def test_fit_finds_local_posterior_maximum_with_partial_labels():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12, 3))
    observed_labels = rng.choice([0, 1, UNKNOWN], 12)

    def log_posterior(params):
        model = ChainModel(params[:3], params[3:].reshape(2, 2))
        log_likelihood = 0
        for chain in chain_slices():
            labels, probabilities = enumerate_labellings(model, features[chain])
            is_consistent = (
                (labels == observed_labels[chain]) | (observed_labels[chain] == UNKNOWN)
            ).all(axis=1)
            log_likelihood += np.log(probabilities[is_consistent].sum())
        return log_likelihood - params @ params / 2

    fitted_model = ChainModel(np.zeros(3), np.zeros((2, 2))).fit(
        features, observed_labels, BOUNDS, penalty=1.0
    )
    best_params = np.r_[fitted_model.weights, fitted_model.transitions.ravel()]
    perturbations = 0.15 * np.r_[np.eye(7), -np.eye(7)]
    assert all(
        log_posterior(best_params) > log_posterior(best_params + delta)
        for delta in perturbations
    )


def test_viterbi_breaks_ties_with_first_label():
    zero_model = ChainModel(np.zeros(1), np.zeros((2, 2)))
    assert not zero_model.viterbi(np.ones((12, 1)), BOUNDS).any()
