"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 3e-3
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 61)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output."""

    mean: np.ndarray
    scale: np.ndarray
    parameters: Sequence[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_size: int = 32,
        steps: int = 1500,
        seed: int = 0,
    ) -> Network:
        """Train a network, holding out every fifth row for calibration. With no rows, it always predicts 0.5."""
        rng = np.random.default_rng(seed)
        n_features = inputs.shape[1]
        initial_parameters = [
            rng.normal(0, 0.3 / n_features**0.5, (n_features, hidden_size)),
            np.zeros(hidden_size),
            np.zeros(hidden_size),
            np.zeros(1),
        ]
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), initial_parameters)
        mean = inputs.mean(axis=0)
        scale = inputs.std(axis=0) + 1e-2
        is_holdout = (
            np.arange(len(labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
        )
        network = cls(
            mean,
            scale,
            _optimize_with_adam(
                initial_parameters,
                (inputs[~is_holdout] - mean) / scale,
                labels[~is_holdout],
                steps,
                rng,
            ),
        )
        return (
            network.calibrated(inputs[is_holdout], labels[is_holdout])
            if is_holdout.any()
            else network
        )

    def calibrated(self, inputs: np.ndarray, labels: np.ndarray) -> Network:
        """Return a copy of the network with the temperature that minimises log loss on the given held-out rows.

        Labels are Laplace-smoothed to avoid overconfidence when a small holdout set is classified perfectly.
        """
        targets = (labels * len(labels) + 1) / (len(labels) + 2)
        logits = self._logits(inputs) / _TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self._logits(inputs) / self.temperature)

    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        return _forward(self.parameters, (inputs - self.mean) / self.scale)[1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _forward(
    parameters: Sequence[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _compute_gradients(
    parameters: Sequence[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, _, output_weights, _ = parameters
    hidden, logits = _forward(parameters, inputs)
    output_error = (_sigmoid(logits) - labels) / len(labels)
    hidden_error = np.outer(output_error, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ output_error + _WEIGHT_DECAY * output_weights,
        output_error.sum(keepdims=True),
    ]


def _optimize_with_adam(
    initial_parameters: Sequence[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    parameters = [param.copy() for param in initial_parameters]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in initial_parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = _compute_gradients(
            parameters, inputs[batch_indices], labels[batch_indices]
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return parameters
