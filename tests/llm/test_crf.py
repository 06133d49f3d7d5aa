"""Test CRF forward-backward against brute-force enumeration, and training on sequences with known transitions."""

from itertools import product

import numpy as np
import pytest

from gridflow.llm import crf


def make_chains(items, is_sequence_start):
    vocabulary = np.arange(max(items) + 1)
    return crf.Chains(
        crf.Features.of([(vocabulary, vocabulary, 1.0)]),
        np.array(items),
        np.array(is_sequence_start),
    )


def brute_force_marginals(scores, transitions):
    n_labels, length = scores.shape
    marginals = np.zeros_like(scores)
    for path in map(np.array, product(range(n_labels), repeat=length)):
        marginals[path, range(length)] += np.exp(
            scores[path, range(length)].sum() + transitions[path[:-1], path[1:]].sum()
        )
    return marginals / marginals.sum(axis=0)


@pytest.mark.parametrize("stickiness", [0, 12])
def test_marginals_match_brute_force_even_with_strong_self_transitions(stickiness):
    rng = np.random.default_rng(1)
    lengths = [7, 1, 2, 6, 7, 5, 7, 3]
    items = rng.integers(0, 5, sum(lengths))
    chains = make_chains(items, [i == 0 for length in lengths for i in range(length)])
    weights = rng.normal(size=(3, 5))
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    sequences = np.split(items, np.cumsum(lengths)[:-1])
    expected = np.hstack(
        [
            brute_force_marginals(weights[:, sequence], transitions)
            for sequence in sequences
        ]
    )
    assert crf.ChainModel(chains.features.slot, weights, transitions).marginals(
        chains
    ) == pytest.approx(expected)


def test_learns_transitions_and_labels_ambiguous_items():
    labels = np.arange(600) % 3
    items = np.where(np.random.default_rng(0).random(600) < 0.5, 3, labels)
    model = crf.fit(make_chains(items, np.arange(600) % 50 == 0), labels, 3)
    assert model.transitions.argmax(axis=1).tolist() == [1, 2, 0]
    held_out = make_chains([3, 3, 1, 3], [True, False, False, False])
    assert model.marginals(held_out).argmax(axis=0).tolist() == [2, 0, 1, 2]
