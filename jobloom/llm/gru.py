"""A bidirectional GRU with attention pooling that produces one logit per input window.

``inputs`` has one row per distinct word and ``windows`` holds row indices, so each word's input
projection is computed only once. Row 0 is padding and is masked out of the attention.
Weights are indexed by direction on the first axis and by gate (update, reset, candidate) on the
second. The two columns of ``readout`` project a hidden state to its attention score and value.
"""

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]

_WINDOWS_PER_BATCH = 1024


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

    return {
        "input": normal(2, 3, input_size, hidden_size),
        "recurrent": normal(2, 3, hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3, 1, hidden_size), np.float32),
        "readout": normal(2, hidden_size, 2),
        "bias": np.zeros(1, np.float32),
    }


def logits(weights: Weights, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Compute each window's logit, holding only one batch's current hidden state at a time."""
    readouts = np.zeros((*windows.T.shape, 2), inputs.dtype)
    for direction in (0, 1):
        projected = _project_inputs(weights, direction, inputs)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            for position, state, _ in _steps(
                weights, direction, projected, windows[batch_slice]
            ):
                readouts[position, batch_slice] += state @ weights["readout"][direction]
    return (_attention_weights(readouts, windows) * readouts[..., 1]).sum(
        axis=0
    ) + weights["bias"]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean logistic loss with respect to the weights and inputs."""
    traces = [
        list(
            _steps(
                weights, direction, _project_inputs(weights, direction, inputs), windows
            )
        )
        for direction in (0, 1)
    ]
    readouts = np.zeros((*windows.T.shape, 2), inputs.dtype)
    for direction, trace in enumerate(traces):
        for position, state, _ in trace:
            readouts[position] += state @ weights["readout"][direction]
    attention = _attention_weights(readouts, windows)
    values = readouts[..., 1]
    pooled = (attention * values).sum(axis=0)

    grad_logit = (
        sigmoid(pooled + weights["bias"]) - labels.astype(inputs.dtype)
    ) / len(labels)
    grad_value = attention * grad_logit
    grad_readout = np.stack([grad_value * (values - pooled), grad_value], axis=-1)
    grads = {name: np.zeros_like(weight) for name, weight in weights.items()}
    grads["bias"] += grad_logit.sum()
    grad_inputs = np.zeros((*windows.T.shape, inputs.shape[1]), inputs.dtype)
    for direction, trace in enumerate(traces):
        readout = weights["readout"][direction].T
        recurrent = weights["recurrent"][direction].mT
        grad_state = 0
        for (
            position,
            state,
            (prev_state, update, reset, candidate, hidden_proj),
        ) in reversed(trace):
            grads["readout"][direction] += state.T @ grad_readout[position]
            grad_state = grad_state + grad_readout[position] @ readout
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_gates = np.stack([grad_update, grad_reset, grad_candidate])
            grads["gate_bias"][direction] += grad_gates.sum(axis=1, keepdims=True)
            grads["input"][direction] += inputs[windows[:, position]].T @ grad_gates
            grad_inputs[position] += (grad_gates @ weights["input"][direction].mT).sum(
                axis=0
            )
            grad_gates[2] *= reset
            grads["recurrent"][direction] += prev_state.T @ grad_gates
            grad_state = grad_state * (1 - update) + (grad_gates @ recurrent).sum(
                axis=0
            )
    grad_inputs = grad_inputs.reshape(-1, inputs.shape[1])
    return grads, scatter_add_rows(grad_inputs, windows.T.ravel(), len(inputs))


def scatter_add_rows(
    rows: np.ndarray, indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``rows`` by their target ``indices`` into a matrix with ``num_rows`` rows."""
    columns = [np.bincount(indices, column, num_rows) for column in rows.T]
    return np.stack(columns, axis=1).astype(rows.dtype)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam (Kingma and Ba, 2015) with default hyperparameters. Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *weight.shape)) for name, weight in weights.items()
        }
        self._steps = 0

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def _project_inputs(weights: Weights, direction: int, inputs: np.ndarray) -> np.ndarray:
    projected = inputs @ weights["input"][direction]
    projected += weights["gate_bias"][direction]
    return projected


def _steps(
    weights: Weights, direction: int, projected: np.ndarray, windows: np.ndarray
) -> Iterator[tuple[int, np.ndarray, tuple]]:
    """Yield each time step's position, hidden state and activations cached for backpropagation."""
    positions = range(windows.shape[1])
    state = np.zeros((len(windows), projected.shape[-1]), projected.dtype)
    for position in reversed(positions) if direction else positions:
        input_proj = projected.take(windows[:, position], axis=1)
        hidden_proj = state @ weights["recurrent"][direction]
        update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        prev_state = state
        state = state + update * (candidate - state)
        yield position, state, (prev_state, update, reset, candidate, hidden_proj[2])


def _attention_weights(readouts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    scores = np.where(windows.T > 0, readouts[..., 0], -1e30)
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
