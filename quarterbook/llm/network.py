"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from typing import NamedTuple

import numpy as np

from quarterbook.llm.label_model import sigmoid

HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_SIZE = 128
LEARNING_RATE = 0.003
L2_PENALTY = 0.01

# Every nth row is held out from training and used to fit the temperature.
CALIBRATION_STRIDE = 5

_TEMPERATURE_GRID = np.geomspace(0.25, 8, 81)
_MAX_Z_SCORE = 6


class Network(NamedTuple):
    """Model parameters. ``centre`` and ``scale`` standardise the inputs; each layer's last row is its bias."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return sigmoid(self.forward(features)[-1] / self.temperature)

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the input to each layer and the uncalibrated logits."""
        inputs = _add_bias_column(
            np.clip((features - self.centre) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE)
        )
        activations = _add_bias_column(np.maximum(inputs @ self.hidden, 0))
        return inputs, activations, activations @ self.output


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Fit to 0/1 labels, deterministically for the same rows and order. With no rows, the network predicts 0.5."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden = rng.normal(0, num_features**-0.5, (num_features + 1, HIDDEN_UNITS))
    output = np.zeros(HIDDEN_UNITS + 1)
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), hidden, output)

    network = Network(
        features.mean(axis=0), features.std(axis=0) + 1e-6, hidden, output
    )
    is_holdout = np.arange(len(labels)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    _train_with_adam(network, features[~is_holdout], labels[~is_holdout], rng)
    return network._replace(
        temperature=fit_temperature(
            network.forward(features[is_holdout])[-1], labels[is_holdout]
        )
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss, regularised so that small samples keep it near 1."""
    negative_margins = np.where(labels > 0, -logits, logits)
    losses = (
        np.logaddexp(0, negative_margins / _TEMPERATURE_GRID[:, None]).sum(axis=1)
        + np.log(_TEMPERATURE_GRID) ** 2
    )
    return float(_TEMPERATURE_GRID[np.argmin(losses)])


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimise the L2-regularised cross-entropy with Adam, updating the weights in place."""
    layers = network.hidden, network.output
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_indexes = rng.integers(len(labels), size=BATCH_SIZE)
        inputs, activations, logits = network.forward(features[batch_indexes])
        errors = (sigmoid(logits) - labels[batch_indexes]) / BATCH_SIZE
        hidden_errors = np.outer(errors, network.output[:-1]) * (
            activations[:, :-1] > 0
        )
        gradients = inputs.T @ hidden_errors, activations.T @ errors
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, gradient, first_moment, second_moment in zip(
            layers, gradients, first_moments, second_moments
        ):
            gradient[:-1] += L2_PENALTY * layer[:-1]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _add_bias_column(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])
