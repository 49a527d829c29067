"""Lightweight NumPy models and training routines used by the classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 3000
_BATCH_SIZE = 128
_WEIGHT_DECAY = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Parameters are updated in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        """Apply one update to each parameter, using ``rate`` as the learning rate."""
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                rate
                * first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8)
            )


@dataclass
class TwoLayerNetwork:
    """A network with one ReLU hidden layer and a sigmoid output, whose logit is divided by ``temperature``."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer's activations for each row of features."""
        return np.maximum(
            np.einsum("nf,fh->nh", features, self.hidden_weights) + self.hidden_bias, 0
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds. Each row's result is bit-identical regardless of the rest of the batch."""
        return (self.hidden(features) * self.output_weights).sum(
            axis=1
        ) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int = 0
) -> TwoLayerNetwork:
    """Train a network by minimising cross-entropy on random mini-batches, with weight decay."""
    rng = np.random.default_rng(seed)
    parameters = [
        rng.normal(0, 0.1, (features.shape[1], hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(1),
    ]
    network = TwoLayerNetwork(*parameters)
    optimiser = Adam(parameters)
    for step in range(_TRAINING_STEPS):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden = network.hidden(features[batch_indices])
        error = (
            sigmoid(hidden @ network.output_weights + network.output_bias)
            - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
        gradients = [
            np.einsum("nf,nh->fh", features[batch_indices], hidden_error)
            + _WEIGHT_DECAY * network.hidden_weights,
            hidden_error.sum(axis=0),
            error @ hidden + _WEIGHT_DECAY * network.output_weights,
            error.sum(keepdims=True),
        ]
        optimiser.step(gradients, rate=0.01 * (1 - step / _TRAINING_STEPS))
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out data (Guo et al., 2017).

    Platt's smoothed targets keep the temperature from going to zero when the data is perfectly separated.
    """
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )

    def cross_entropy(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=cross_entropy))
