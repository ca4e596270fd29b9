"""A two-layer network for binary classification, with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS, _BATCH_ROWS = 2_000, 128
_LEARNING_RATE = 0.02
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-3
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.1, 100, 301)
_MAX_DEVIATIONS = 6


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardised(self, features: np.ndarray) -> np.ndarray:
        """Standardise the features, clipping outliers so that no single feature dominates."""
        return np.clip(
            (features - self.centre) / self.scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the logit for each row of standardised inputs."""
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.forward(self.standardised(features))[1] / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, n_hidden: int = 32
) -> Network:
    """Train the network, holding out every fifth row to calibrate the temperature.

    With no training rows, the network always predicts 0.5.
    """
    rng = np.random.default_rng(0)
    n_inputs = features.shape[1]
    hidden_weights = rng.normal(0, n_inputs**-0.5, (n_inputs, n_hidden))
    params = hidden_weights, np.zeros(n_hidden), np.zeros(n_hidden), np.zeros(1)
    if not len(labels):
        return Network(np.zeros(n_inputs), np.ones(n_inputs), *params)
    network = Network(
        features.mean(0, np.float64), features.std(0, np.float64) + 1e-4, *params
    )
    inputs = network.standardised(features)
    is_held_out = np.arange(1, len(labels) + 1) % _CALIBRATE_EVERY == 0
    _run_gradient_descent(network, inputs[~is_held_out], labels[~is_held_out], rng)
    if not is_held_out.any():
        return network
    logits = network.forward(inputs[is_held_out])[1]
    return replace(network, temperature=fit_temperature(logits, labels[is_held_out]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature with the lowest log loss.

    Targets are smoothed as in Platt (1999), so that perfectly separable data does not drive the
    temperature to zero.
    """
    n_pos = labels.sum()
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(1).argmin()]
    )


def _run_gradient_descent(
    network: Network, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Run mini-batch SGD with momentum on the log loss, updating the weights in place."""
    weights = (
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    )
    velocities = [np.zeros_like(weight) for weight in weights]
    for step in range(_STEPS):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden, logits = network.forward(inputs[batch])
        d_logits = (_sigmoid(logits) - labels[batch]) / _BATCH_ROWS
        d_hidden = np.outer(d_logits, network.output_weights) * (hidden > 0)
        gradients = (
            inputs[batch].T @ d_hidden,
            d_hidden.sum(0),
            hidden.T @ d_logits,
            d_logits.sum(),
        )
        for weight, velocity, gradient in zip(weights, velocities, gradients):
            velocity[:] = _MOMENTUM * velocity + gradient + _WEIGHT_DECAY * weight
            weight -= _LEARNING_RATE * (1 - step / _STEPS) * velocity


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
