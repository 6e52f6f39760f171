"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each bag of feature vectors has one label. Each vector is encoded, a gated network assigns attention weights to the
encodings, and a logistic unit scores their weighted mean.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

ENCODING_UNITS = 32
ATTENTION_UNITS = 16
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


class ForwardPass(NamedTuple):
    """Activations and scores for a batch of bags whose instances are concatenated."""

    encodings: np.ndarray
    values: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """A gated attention network. ``layers`` maps each layer name to a weight matrix whose last row is the bias."""

    layers: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> "GatedAttention":
        """Initialize a network with random hidden layers and a zero output layer, so that every bag scores 0.5."""
        shapes = {
            "encoder": (n_features + 1, ENCODING_UNITS),
            "value": (ENCODING_UNITS + 1, ATTENTION_UNITS),
            "gate": (ENCODING_UNITS + 1, ATTENTION_UNITS),
            "attention": (ATTENTION_UNITS + 1, 1),
        }
        hidden_layers = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        return cls(hidden_layers | {"output": np.zeros((ENCODING_UNITS + 1, 1))})

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        """Run the forward pass on ``instances`` split into bags by ``bag_sizes``. Bags must not be empty."""
        offsets = np.cumsum(bag_sizes) - bag_sizes
        encodings = np.tanh(self._apply("encoder", instances))
        values = np.tanh(self._apply("value", encodings))
        gates = _sigmoid(self._apply("gate", encodings))
        logits = self._apply("attention", values * gates)
        weights = np.exp(
            logits - np.maximum.reduceat(logits, offsets).repeat(bag_sizes, axis=0)
        )
        attention = weights / np.add.reduceat(weights, offsets).repeat(
            bag_sizes, axis=0
        )
        pooled = np.add.reduceat(attention * encodings, offsets)
        return ForwardPass(
            encodings,
            values,
            gates,
            attention,
            pooled,
            _sigmoid(self._apply("output", pooled))[:, 0],
        )

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the bags' mean cross-entropy loss with respect to each layer."""
        encodings, values, gates, attention, pooled, scores = self.forward(
            instances, bag_sizes
        )
        gradients = {}

        def backward(
            name: str, inputs: np.ndarray, grad_output: np.ndarray
        ) -> np.ndarray:
            gradients[name] = np.vstack(
                [inputs.T @ grad_output, grad_output.sum(axis=0)]
            )
            return grad_output @ self.layers[name][:-1].T

        grad_pooled = backward(
            "output", pooled, (scores - labels)[:, None] / len(labels)
        ).repeat(bag_sizes, axis=0)
        centered_grad_attention = (
            grad_pooled * (encodings - pooled.repeat(bag_sizes, axis=0))
        ).sum(axis=1, keepdims=True)
        grad_gated_values = backward(
            "attention", values * gates, attention * centered_grad_attention
        )
        grad_encodings = (
            attention * grad_pooled
            + backward("value", encodings, grad_gated_values * gates * (1 - values**2))
            + backward(
                "gate", encodings, grad_gated_values * values * gates * (1 - gates)
            )
        )
        backward("encoder", instances, grad_encodings * (1 - encodings**2))
        return gradients

    def _apply(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.layers[name][:-1] + self.layers[name][-1]


def fit(
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    steps: int,
    seed: int = 0,
) -> GatedAttention:
    """Train with Adam on random mini-batches of bags, decaying the learning rate linearly to zero over ``steps``."""
    rng = np.random.default_rng(seed)
    network = GatedAttention.untrained(n_features, rng)
    first_moments = {
        name: np.zeros_like(layer) for name, layer in network.layers.items()
    }
    second_moments = {
        name: np.zeros_like(layer) for name, layer in network.layers.items()
    }
    for step in range(1, steps + 1 if bags else 0):
        batch_indices = rng.integers(len(bags), size=BAGS_PER_STEP)
        instances = np.concatenate([bags[i] for i in batch_indices], dtype=np.float64)
        gradients = network.gradients(
            instances,
            np.array([len(bags[i]) for i in batch_indices]),
            labels[batch_indices],
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, layer in network.layers.items():
            gradient = gradients[name] + WEIGHT_DECAY * layer
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            layer -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
