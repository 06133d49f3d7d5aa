"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Sequences are concatenated, and a mask marks the first position of each. Per-position arrays have one row per label.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from gridflow.llm.texts import HASH_MULTIPLIER, mix

_FEATURE_BITS = 20


class Features(NamedTuple):
    """A sparse feature matrix in COO format: `value[i]` is the value of feature `slot[i]` for item `item[i]`."""

    item: np.ndarray
    slot: np.ndarray
    value: np.ndarray

    @staticmethod
    def of(
        feature_groups: list[tuple[np.ndarray, np.ndarray, np.ndarray | float]],
    ) -> Features:
        """Hash feature groups, each given as `(items, keys, values)`, into a shared feature space."""
        parts = []
        for group_idx, (item, key, value) in enumerate(feature_groups):
            slot = mix(
                key.astype(np.uint64) * HASH_MULTIPLIER + np.uint64(group_idx)
            ) >> np.uint64(64 - _FEATURE_BITS)
            parts.append(
                (
                    item.astype(np.int32),
                    slot.astype(np.int32),
                    np.full(len(item), value, np.float32),
                )
            )
        return Features(*map(np.concatenate, zip(*parts)))


class Chains(NamedTuple):
    """A batch of sequences. Position `p` references `item[p]`, so each word's features are computed only once."""

    features: Features
    item: np.ndarray
    first: np.ndarray


class ChainModel(NamedTuple):
    """CRF parameters: `weights[label, n]` weights feature `slots[n]`; `transitions[a, b]` scores label `b` after `a`."""

    slots: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, chains: Chains) -> np.ndarray:
        """Compute each label's probability at each position, given the whole sequence, using forward-backward."""
        slot_to_column = np.full(1 << _FEATURE_BITS, len(self.slots), np.int32)
        slot_to_column[self.slots] = np.arange(len(self.slots))
        padded_weights = np.pad(self.weights, ((0, 0), (0, 1)))
        potentials = np.exp(
            _emission_scores(
                chains, slot_to_column[chains.features.slot], padded_weights
            )
        )
        forward, backward = _forward_backward(
            potentials, chains.first, np.exp(self.transitions)
        )
        beliefs = forward * potentials * backward
        return beliefs / beliefs.sum(axis=0)


def fit(
    chains: Chains, labels: np.ndarray, num_labels: int, l2_penalty: float = 1.0
) -> ChainModel:
    """Fit a CRF by maximising the log-likelihood of `labels` minus `l2_penalty` times half the squared weight norm."""
    slots, column = np.unique(chains.features.slot, return_inverse=True)
    one_hot = np.arange(num_labels)[:, None] == labels
    next_idx = np.flatnonzero(~chains.first)
    observed_counts = one_hot[:, next_idx - 1].astype(float) @ one_hot[:, next_idx].T

    def unpack(params: np.ndarray) -> ChainModel:
        param_matrix = params.reshape(num_labels, -1)
        return ChainModel(
            slots, param_matrix[:, : len(slots)], param_matrix[:, len(slots) :]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        _, weights, transitions = unpack(params)
        scores = _emission_scores(chains, column, weights)
        potentials = np.exp(scores)
        exp_transitions = np.exp(transitions)
        forward, backward = _forward_backward(potentials, chains.first, exp_transitions)
        alpha = forward * potentials
        evidence = alpha.sum(axis=0)
        normalizer = (alpha * backward).sum(axis=0)
        loss = (
            np.log(evidence).sum()
            - scores[one_hot].sum()
            - (observed_counts * transitions).sum()
        )
        expected_counts = exp_transitions * (
            (alpha / evidence)[:, next_idx - 1]
            @ (potentials * backward / normalizer)[:, next_idx].T
        )
        item_grads = (
            np.bincount(chains.item, residual)
            for residual in alpha * backward / normalizer - one_hot
        )
        item, _, value = chains.features
        feature_grads = [
            np.bincount(column, item_grad[item] * value, len(slots))
            for item_grad in item_grads
        ]
        gradient = np.hstack([feature_grads, expected_counts - observed_counts]).ravel()
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    return unpack(
        _minimize(loss_and_gradient, np.zeros(num_labels * (len(slots) + num_labels)))
    )


def _emission_scores(
    chains: Chains, column: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute emission scores relative to each position's maximum, clipped so `exp` does not underflow to zero."""
    item, _, value = chains.features
    num_items = chains.item.max(initial=-1) + 1
    scores = np.array(
        [np.bincount(item, row[column] * value, num_items) for row in weights], float
    )
    return np.maximum(scores - scores.max(axis=0), -300).take(chains.item, axis=1)


def _forward_backward(
    potentials: np.ndarray, is_start: np.ndarray, exp_transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the incoming forward and backward messages at each position."""
    is_end = np.roll(is_start, -1)
    return (
        _forward(potentials, is_start, exp_transitions),
        _forward(potentials[:, ::-1], is_end[::-1], exp_transitions.T)[:, ::-1],
    )


def _forward(
    potentials: np.ndarray, is_start: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position.

    Looping over positions would be slow in NumPy, so they are split into chunks and vectorised across chunks. Each
    chunk starts from the preceding chunk's final state in the previous pass, until these states converge. The result
    is exact after at most one pass per chunk. The initial state's influence decays quickly, so two or three passes
    are usually enough.
    """
    num_labels, num_positions = potentials.shape
    chunk_size = math.isqrt(num_positions // 16) + 1
    num_chunks = num_positions // chunk_size + 1
    padding = num_chunks * chunk_size - num_positions
    chunked = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        num_labels, num_chunks, chunk_size
    )
    chunked = np.ascontiguousarray(chunked.transpose(2, 0, 1))
    resets = [
        np.flatnonzero(mask)
        for mask in np.append(is_start, np.ones(padding, bool))
        .reshape(num_chunks, chunk_size)
        .T
    ]
    messages = np.empty_like(chunked)
    initial_state = np.ones((num_labels, num_chunks))
    for _ in range(num_chunks):
        state = initial_state
        for message, potential, reset_idx in zip(messages, chunked, resets):
            np.matmul(exp_transitions.T, state, out=message)
            message[:, reset_idx] = 1
            state = message * potential
            state /= state.sum(axis=0)
        prev_initial_state = initial_state
        initial_state = np.roll(state, 1, axis=1)
        if np.allclose(prev_initial_state, initial_state, rtol=1e-10, atol=0):
            break
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_positions]


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the loss improves by less than 1% over five iterations."""
    loss, gradient = objective(params)
    history = deque(maxlen=8)
    losses = deque([math.inf], maxlen=5)
    while losses[0] - loss > 0.01 * loss and gradient @ gradient > 1e-12:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        # Scale the step so no weight changes by more than 1, which keeps the exponentials finite.
        step = direction / max(1, np.abs(direction).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        losses.append(loss)
        params, (loss, gradient) = params + step, trial
    return params
