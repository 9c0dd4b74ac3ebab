"""A bidirectional gated recurrent unit (GRU) network that labels every byte in a window.

In each direction, with byte embedding x and hidden state h (Cho et al., 2014):

    update = sigmoid(x[0] + h @ U[0])
    reset = sigmoid(x[1] + h @ U[1])
    candidate = tanh(x[2] + reset * (h @ U[2]))
    h = candidate + update * (h - candidate)

Each position is classified by a softmax layer over the hidden states of both directions. Windows
are the columns of a symbol matrix, so each time step processes the whole batch. Short windows are
right-padded with `PAD`. Its embedding is zero, which keeps the backward state at zero until it
reaches the text, so padding does not affect the results.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PAD = 256

_ADAM_DECAYS = (0.9, 0.99)
_MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """GRU weights. All but `bias` are indexed by direction, and the first two then by gate."""

    symbols: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> Network:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return (scale * rng.standard_normal(shape)).astype(np.float32)

        embeddings = sample_normal(0.3, 2, 3, PAD + 1, hidden_size)
        # Bias the update gates toward the previous state, so context propagates from the start.
        embeddings[:, 0] += 1.5
        embeddings[:, :, PAD] = 0
        scale = hidden_size**-0.5
        recurrent = sample_normal(scale, 2, 3, hidden_size, hidden_size)
        output = sample_normal(scale, 2, hidden_size, n_labels)
        return cls(embeddings, recurrent, output, np.zeros(n_labels, np.float32))


def predict_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities indexed by (position, label, window), with zeros at padded positions."""
    seq_len, batch_size = windows.shape
    hidden_size, n_labels = network.output.shape[1:]
    logits = np.empty((seq_len, n_labels, batch_size), network.bias.dtype)
    logits[:] = network.bias[:, None]
    inputs, hidden_proj = np.empty((2, 3, batch_size, hidden_size), logits.dtype)
    gates, candidate = inputs[:2], inputs[2]
    # Since sigmoid(a) = (1 + tanh(a / 2)) / 2, halving the weights gives 2 * gate in fewer passes.
    embeddings = network.symbols * np.array([0.5, 0.5, 1], logits.dtype)[:, None, None]
    recurrent = network.recurrent / 2
    for direction, positions in enumerate([range(seq_len), reversed(range(seq_len))]):
        state = np.zeros((batch_size, hidden_size), logits.dtype)
        for position in positions:
            embeddings[direction].take(
                windows[position], axis=1, out=inputs, mode="clip"
            )
            np.matmul(state, recurrent[direction], out=hidden_proj)
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            hidden_proj[2] *= gates[1]
            candidate += hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state -= candidate
            state *= gates[0]
            state *= 0.5
            state += candidate
            logits[position] += network.output[direction].T @ state.T
    return _softmax(logits, axis=1) * (windows != PAD)[:, None]


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    bidir_windows = np.stack([windows, windows[::-1]], axis=1)
    inputs = np.stack(
        [
            network.symbols[direction][:, bidir_windows[:, direction]]
            for direction in range(2)
        ]
    )
    inputs = np.ascontiguousarray(inputs.transpose(2, 0, 1, 3, 4))
    states = np.zeros((len(windows) + 1, *inputs[0, :, 0].shape), inputs.dtype)
    activations = []
    for step, step_input in enumerate(inputs):
        hidden_proj = states[step][:, None] @ network.recurrent
        update, reset = (
            0.5 + 0.5 * np.tanh((step_input[:, :2] + hidden_proj[:, :2]) / 2)
        ).swapaxes(0, 1)
        candidate = np.tanh(step_input[:, 2] + reset * hidden_proj[:, 2])
        states[step + 1] = candidate + update * (states[step] - candidate)
        activations.append((update, reset, candidate, hidden_proj[:, 2]))

    bidir_logits = states[1:] @ network.output
    d_logits = _softmax(
        bidir_logits[:, 0] + bidir_logits[::-1, 1] + network.bias, axis=2
    )
    d_logits[:, np.arange(len(labels)), labels] -= 1
    d_logits *= (windows != PAD)[..., None] / np.count_nonzero(windows != PAD)
    d_bidir_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_outputs = d_bidir_logits @ network.output.swapaxes(1, 2)

    d_inputs, d_hidden_proj = np.empty((2, *inputs.shape), inputs.dtype)
    d_state = np.zeros_like(states[0])
    recurrent_t = network.recurrent.swapaxes(2, 3).copy()
    for step, (update, reset, candidate, candidate_proj) in reversed(
        list(enumerate(activations))
    ):
        d_state = d_state + d_outputs[step]
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_inputs[step, :, 0] = (
            d_state * (states[step] - candidate) * update * (1 - update)
        )
        d_inputs[step, :, 1] = d_candidate * candidate_proj * reset * (1 - reset)
        d_inputs[step, :, 2] = d_candidate
        d_hidden_proj[step] = d_inputs[step]
        d_hidden_proj[step, :, 2] *= reset
        d_state = d_state * update + (d_hidden_proj[step] @ recurrent_t).sum(axis=1)

    one_hot = np.eye(PAD + 1, dtype=inputs.dtype)[
        bidir_windows.swapaxes(0, 1).reshape(2, -1)
    ]
    d_inputs_flat = d_inputs.transpose(1, 2, 0, 3, 4).reshape(2, 3, windows.size, -1)
    d_embeddings = one_hot.swapaxes(1, 2)[:, None] @ d_inputs_flat
    d_embeddings[:, :, PAD] = 0
    return Network(
        d_embeddings,
        (states[:-1].swapaxes(2, 3)[:, :, None] @ d_hidden_proj).sum(axis=0),
        (states[1:].swapaxes(2, 3) @ d_bidir_logits).sum(axis=0),
        d_logits.sum(axis=(0, 1)),
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Network:
    """Train a copy of the network on (windows, labels) batches, one Adam step per learning rate."""
    network = Network(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    beta1, beta2 = _ADAM_DECAYS
    for step, (learning_rate, batch) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        grads = compute_gradients(network, *batch)
        grad_norm = float(np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad = grad * (_MAX_GRADIENT_NORM / max(grad_norm, _MAX_GRADIENT_NORM))
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad * grad - v)
            denominator = np.sqrt(v / (1 - beta2**step)) + 1e-6
            weights -= learning_rate * m / (1 - beta1**step) / denominator
    return network


def _softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Apply softmax in place."""
    logits -= logits.max(axis=axis, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=axis, keepdims=True)
    return logits
