"""A bidirectional LSTM for sequence labelling, implemented in NumPy and trained with Adam.

Sequences are concatenated and delimited by ``bounds``. They are processed longest first, so no padding is needed.
"""

from collections.abc import Iterator

import numpy as np

from matchloom.llm.arrays import lengths_to_bounds, concat_ranges

Weights = dict[str, np.ndarray]


def init_weights(n_features: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise a dense input layer, one LSTM per direction, and a linear output layer over all three."""

    def sample_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

    return {
        "embed": sample_normal(n_features, n_hidden),
        "input": sample_normal(2, n_hidden, 4 * n_hidden),
        "recurrent": sample_normal(2, n_hidden, 4 * n_hidden),
        "bias": np.zeros((2, 1, 4 * n_hidden), np.float32),
        "output": sample_normal(3, n_hidden, 1)[..., 0],
    }


def predict_logits(
    weights: Weights, features: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the logit of each sequence item."""
    return np.einsum(
        "lnh,lh->n", _forward_pass(weights, features, bounds), weights["output"]
    )


def compute_gradients(
    weights: Weights, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean logistic loss using backpropagation through time."""
    tape = []
    layers = _forward_pass(weights, features, bounds, tape)
    d_logits = (
        _sigmoid(np.einsum("lnh,lh->n", layers, weights["output"])) - labels
    ) / len(labels)
    d_layers = d_logits[None, :, None] * weights["output"][:, None, :]

    d_inputs = np.empty((2, len(features), weights["bias"].shape[-1]), layers.dtype)
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_hidden, d_cell = np.zeros((2, 2, len(bounds) - 1, layers.shape[-1]), layers.dtype)
    for indices, hidden, cell, gates, candidate, tanh_cell in reversed(tape):
        n_active = hidden.shape[1]
        input_gate, forget_gate, output_gate = np.split(gates, 3, axis=-1)
        d_output = d_hidden[:, :n_active] + d_layers[indices]
        d_state = d_cell[:, :n_active] + d_output * output_gate * (1 - tanh_cell**2)
        d_gates = (
            np.concatenate(
                (d_state * candidate, d_state * cell, d_output * tanh_cell), -1
            )
            * gates
            * (1 - gates)
        )
        d_inputs[indices] = d_preactivations = np.concatenate(
            (d_gates, d_state * input_gate * (1 - candidate**2)), -1
        )
        d_recurrent += hidden.mT @ d_preactivations
        d_hidden[:, :n_active], d_cell[:, :n_active] = (
            d_preactivations @ weights["recurrent"].mT,
            d_state * forget_gate,
        )

    d_embedded = (d_layers[2] + (d_inputs @ weights["input"].mT).sum(axis=0)) * (
        1 - layers[2] ** 2
    )
    return {
        "embed": features.T @ d_embedded,
        "input": layers[2].T @ d_inputs,
        "recurrent": d_recurrent,
        "bias": d_inputs.sum(axis=1, keepdims=True),
        "output": d_logits @ layers,
    }


def train(
    features: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    seed: int,
    n_hidden: int = 24,
    n_steps: int = 600,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    weight_decay: float = 0.1,
) -> Weights:
    """Fit new weights on random mini-batches of sequences, with weight decay and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(features.shape[1], n_hidden, rng)
    lengths = np.diff(bounds)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(lengths), size=batch_size)
        indices = concat_ranges(bounds[batch], lengths[batch])
        for name, gradient in compute_gradients(
            weights,
            features[indices],
            lengths_to_bounds(lengths[batch]),
            labels[indices],
        ).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
            direction = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= (
                learning_rate
                * (1 - step / (n_steps + 1))
                * (direction + weight_decay * weights[name])
            )
    return weights


def _forward_pass(
    weights: Weights, features: np.ndarray, bounds: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return each item's forward state, backward state and embedding. ``tape`` records activations for backprop."""
    embedded = np.tanh(features @ weights["embed"])
    inputs = embedded @ weights["input"] + weights["bias"]
    layers = np.stack([embedded] * 3)
    n_hidden = embedded.shape[1]
    hidden, cell = np.zeros((2, 2, len(bounds) - 1, n_hidden), embedded.dtype)
    for indices in _iter_timesteps(bounds):
        prev_state = hidden[:, : indices[1].shape[1]], cell[:, : indices[1].shape[1]]
        preactivations = inputs[indices] + prev_state[0] @ weights["recurrent"]
        gates = _sigmoid(preactivations[..., :-n_hidden])
        candidate = np.tanh(preactivations[..., -n_hidden:])
        cell = (
            gates[..., :n_hidden] * candidate
            + gates[..., n_hidden:-n_hidden] * prev_state[1]
        )
        tanh_cell = np.tanh(cell)
        layers[indices] = hidden = gates[..., -n_hidden:] * tanh_cell
        if tape is not None:
            tape.append((indices, *prev_state, gates, candidate, tanh_cell))
    return layers


def _iter_timesteps(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (direction, item) indices to read at each timestep, for the sequences that are still active."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    endpoints = np.stack((bounds[order], bounds[order + 1] - 1))
    directions = np.array([[0], [1]])
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, n_active in enumerate(active_counts.tolist()):
        yield directions, endpoints[:, :n_active] + [[step], [-step]]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
