"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A *bag* is a document, its instances are passages, and only the bag has a label. Each passage x is encoded as
h = tanh(E x), and gets the weight softmax(w . (tanh(V h) * sigmoid(U h))) within its bag. A logistic unit scores the
weighted sum of the h. There are no passage-level labels, so attention must learn which passages explain the bag label.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sitewarden.llm.arrays import RaggedArray

# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Network(NamedTuple):
    """Layer weights. Each matrix has shape ``(n_inputs + 1, n_outputs)``, with the bias in the last row."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    verdict: np.ndarray


class ForwardOutput(NamedTuple):
    """Forward-pass activations. The first four fields are per passage and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def init_network(
    n_features: int, hidden_dim: int, prior: float, rng: np.random.Generator
) -> Network:
    """Initialise a network with random hidden layers, uniform attention and a score of ``prior`` for every bag."""

    def init_layer(n_inputs: int, n_outputs: int) -> np.ndarray:
        return np.vstack(
            [rng.normal(0, n_inputs**-0.5, (n_inputs, n_outputs)), np.zeros(n_outputs)]
        )

    output_layer = np.zeros((hidden_dim + 1, 1))
    output_layer[-1] = np.log(prior / (1 - prior))
    attn_dim = (hidden_dim + 1) // 2
    return Network(
        init_layer(n_features, hidden_dim),
        init_layer(hidden_dim, attn_dim),
        init_layer(hidden_dim, attn_dim),
        np.zeros((attn_dim + 1, 1)),
        output_layer,
    )


def read(network: Network, bags: RaggedArray) -> ForwardOutput:
    """Run the forward pass. Every bag must contain at least one passage."""
    bag_starts = bags.offsets[:-1]
    bag_indices = bags.owners
    encoded = np.tanh(_linear_forward(network.encoder, bags.values))
    content = np.tanh(_linear_forward(network.content, encoded))
    gate = _sigmoid(_linear_forward(network.gate, encoded))
    attn_logits = _linear_forward(network.relevance, content * gate)
    exp_logits = np.exp(
        attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[bag_indices]
    )
    attention = exp_logits / np.add.reduceat(exp_logits, bag_starts)[bag_indices]
    pooled = np.add.reduceat(attention * encoded, bag_starts)
    return ForwardOutput(
        encoded,
        content,
        gate,
        attention,
        pooled,
        _sigmoid(_linear_forward(network.verdict, pooled))[:, 0],
    )


def compute_gradients(
    network: Network, bags: RaggedArray, labels: np.ndarray
) -> Network:
    """Return the gradient of the mean cross-entropy loss over ``bags`` with respect to every weight."""
    encoded, content, gate, attention, pooled, scores = read(network, bags)
    grad_output = (scores - labels)[:, None] / len(bags)
    grad_pooled = _linear_input_gradient(network.verdict, grad_output)[bags.owners]
    grad_attn_logits = attention * (grad_pooled * (encoded - pooled[bags.owners])).sum(
        axis=1, keepdims=True
    )
    grad_gated = _linear_input_gradient(network.relevance, grad_attn_logits)
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = (
        attention * grad_pooled
        + _linear_input_gradient(network.content, grad_content)
        + _linear_input_gradient(network.gate, grad_gate)
    )
    return Network(
        encoder=_linear_weight_gradient(bags.values, grad_encoded * (1 - encoded**2)),
        content=_linear_weight_gradient(encoded, grad_content),
        gate=_linear_weight_gradient(encoded, grad_gate),
        relevance=_linear_weight_gradient(content * gate, grad_attn_logits),
        verdict=_linear_weight_gradient(pooled, grad_output),
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with an L2 term of ``penalty`` / 2 times the encoder's squared weights."""

    def __init__(self, network: Network, penalty: float) -> None:
        self.network = network
        self._penalty = penalty
        self._means = [np.zeros_like(weights) for weights in network]
        self._squares = [np.zeros_like(weights) for weights in network]
        self._n_steps = 0

    def step(self, bags: RaggedArray, labels: np.ndarray, learning_rate: float) -> None:
        """Run one optimisation step on a labelled batch, updating the weights in place."""
        self._n_steps += 1
        grads = compute_gradients(self.network, bags, labels)
        grads.encoder[:-1] += self._penalty * self.network.encoder[:-1]
        learning_rate *= np.sqrt(1 - _SQUARE_DECAY**self._n_steps) / (
            1 - _MEAN_DECAY**self._n_steps
        )
        for weights, grad, exp_avg, exp_avg_sq in zip(
            self.network, grads, self._means, self._squares, strict=True
        ):
            exp_avg += (1 - _MEAN_DECAY) * (grad - exp_avg)
            exp_avg_sq += (1 - _SQUARE_DECAY) * (grad**2 - exp_avg_sq)
            weights -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def _linear_forward(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return inputs @ layer[:-1] + layer[-1]


def _linear_input_gradient(layer: np.ndarray, grad_output: np.ndarray) -> np.ndarray:
    return grad_output @ layer[:-1].T


def _linear_weight_gradient(inputs: np.ndarray, grad_output: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ grad_output, grad_output.sum(axis=0)])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
