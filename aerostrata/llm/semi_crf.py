"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation splits a token sequence into typed entities of bounded length and single non-entity tokens. Its score is
the sum of each entity's feature weights, which may include span-level features, and a transition weight for each pair
of adjacent labels. Dynamic programming over (position, label) selects boundaries and types jointly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from aerostrata.llm.network import Adam

OUTSIDE = 0
_LOG_ZERO = -1e9
_BATCH_SIZE = 100
_EPOCHS = 4
_WEIGHT_DECAY = 3e-5


class Lattice(NamedTuple):
    """Candidate entities over ``size`` tokens, each with a start index, a length and a row of feature IDs."""

    size: int
    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp(np.maximum(values - max_values, -60)).sum(axis=axis)
    ) + max_values.squeeze(axis)


@dataclass(frozen=True)
class SemiMarkovCrf:
    """A CRF with ``weights`` indexed by (feature, label - 1) and ``transitions`` by (previous label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray
    max_length: int

    def _scores(self, lattices: Sequence[Lattice]) -> np.ndarray:
        """Return segment scores indexed by (lattice, start, length - 1, label), padded with ``OUTSIDE`` tokens."""
        seq_len = max(lattice.size for lattice in lattices) + 1
        batch_scores = np.full(
            (len(lattices), seq_len, self.max_length, len(self.transitions)), _LOG_ZERO
        )
        batch_scores[:, :, 0, OUTSIDE] = 0
        for scores, lattice in zip(batch_scores, lattices):
            scores[lattice.starts, lattice.lengths - 1, 1:] = sum(
                self.weights[column] for column in lattice.features.T
            )
        return batch_scores

    def decode(self, lattice: Lattice) -> list[tuple[int, int, int]]:
        """Run Viterbi decoding and return the entities as (start token, exclusive end token, label) tuples."""
        scores = self._scores([lattice])[0]
        if scores[:, :, 1:].max() + 2 * self.transitions.max() <= 0:
            return []
        best_suffix_scores = np.zeros(
            (len(scores) + self.max_length, len(self.transitions))
        )
        for start in reversed(range(len(scores))):
            scores[start] += best_suffix_scores[start + 1 : start + 1 + self.max_length]
            best_suffix_scores[start] = (
                self.transitions + scores[start].max(axis=0)
            ).max(axis=1)
        entities, start, label = [], 0, OUTSIDE
        while start < lattice.size:
            length_index, label = divmod(
                int((scores[start] + self.transitions[label]).argmax()),
                len(self.transitions),
            )
            if label != OUTSIDE:
                entities.append((start, start + length_index + 1, label))
            start += length_index + 1
        return entities

    def marginals(self, lattices: Sequence[Lattice]) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginal probabilities and expected transition counts with the forward-backward algorithm."""
        scores = self._scores(lattices)
        batch_size, seq_len, max_length, num_labels = scores.shape
        beta = np.zeros((batch_size, seq_len + max_length, num_labels))
        start_beta = np.empty((batch_size, seq_len, num_labels))
        segment_beta = np.empty_like(scores)
        for start in reversed(range(seq_len)):
            segment_beta[:, start] = (
                scores[:, start] + beta[:, start + 1 : start + 1 + max_length]
            )
            start_beta[:, start] = _logsumexp(segment_beta[:, start], 1)
            beta[:, start] = _logsumexp(
                self.transitions + start_beta[:, start, None], 2
            )

        alpha = np.full((batch_size, seq_len + max_length, num_labels), _LOG_ZERO)
        alpha[:, 0, OUTSIDE] = -beta[:, 0, OUTSIDE]
        start_alpha = np.empty_like(start_beta)
        for start in range(seq_len):
            start_alpha[:, start] = _logsumexp(
                alpha[:, start, :, None] + self.transitions, 1
            )
            end_alpha = alpha[:, start + 1 : start + 1 + max_length]
            np.logaddexp(
                end_alpha, start_alpha[:, start, None] + scores[:, start], out=end_alpha
            )
        transition_logp = (
            alpha[:, :seq_len, :, None] + self.transitions + start_beta[:, :, None]
        )
        return np.exp(np.maximum(start_alpha[:, :, None] + segment_beta, -60)), np.exp(
            np.maximum(transition_logp, -60)
        ).sum(axis=(0, 1))


def _gradients(
    model: SemiMarkovCrf, lattices: Sequence[Lattice], targets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute gradients of the mean negative log-likelihood: expected minus observed feature and transition counts."""
    segment_marginals, transition_grad = model.marginals(lattices)
    errors = []
    for probabilities, lattice, target in zip(segment_marginals, lattices, targets):
        error = probabilities[lattice.starts, lattice.lengths - 1]
        prev_label, prev_end = OUTSIDE, 0
        for entity in sorted(np.flatnonzero(target), key=lattice.starts.__getitem__):
            error[entity, target[entity]] -= 1
            if lattice.starts[entity] > prev_end:
                transition_grad[prev_label, OUTSIDE] -= 1
                prev_label = OUTSIDE
            transition_grad[prev_label, target[entity]] -= 1
            prev_label = target[entity]
            prev_end = lattice.starts[entity] + lattice.lengths[entity]
        transition_grad[prev_label, OUTSIDE] -= 1
        errors.append(error[:, 1:])
    # Keep the score of non-entity text at zero, so cropping or padding a lattice does not change its result.
    transition_grad[OUTSIDE, OUTSIDE] = 0
    features = np.concatenate([lattice.features for lattice in lattices])
    weight_grads = [
        np.bincount(
            features.ravel(), np.repeat(error, features.shape[1]), len(model.weights)
        )
        for error in np.concatenate(errors).T
    ]
    return [
        np.stack(weight_grads, axis=1) / len(lattices),
        transition_grad / len(lattices),
    ]


def fit_semi_crf(
    lattices: Sequence[Lattice],
    targets: Sequence[np.ndarray],
    num_features: int,
    num_types: int,
    max_length: int,
) -> SemiMarkovCrf:
    """Fit by maximum conditional likelihood. ``targets`` holds each candidate's label, ``OUTSIDE`` for non-entities."""
    model = SemiMarkovCrf(
        np.zeros((num_features, num_types)),
        np.zeros((num_types + 1, num_types + 1)),
        max_length,
    )
    parameters = [model.weights, model.transitions]
    optimiser = Adam(parameters)
    rng = np.random.default_rng(0)
    # Batch lattices of similar length together to minimise padding.
    batches = list(
        batched(
            sorted(range(len(lattices)), key=lambda i: lattices[i].size), _BATCH_SIZE
        )
    )
    for epoch in range(_EPOCHS if num_types else 0):
        rng.shuffle(batches)
        for batch in batches:
            grads = _gradients(
                model, [lattices[i] for i in batch], [targets[i] for i in batch]
            )
            regularised_grads = [
                grad + _WEIGHT_DECAY * parameter
                for grad, parameter in zip(grads, parameters)
            ]
            optimiser.step(regularised_grads, rate=0.2 * (1 - epoch / _EPOCHS))
    return model
