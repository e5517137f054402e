"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a window.

A batch of windows is an array of symbols with one row per position and one column per window. Gate
arrays are indexed by gate (update, reset, candidate), direction, window and unit. The update and reset
gates use ``(1 + tanh) / 2``, which is the logistic function with its slope doubled, and faster in numpy.
"""

from typing import NamedTuple

import numpy as np

PADDING = 256
_VOCAB_SIZE = PADDING + 1


class Network(NamedTuple):
    """GRU weights. ``inputs`` holds each symbol's contribution to each gate, including the bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "Network":
        shapes = (
            (3, 2, _VOCAB_SIZE, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, num_classes, hidden_size),
            (num_classes, 1, 1),
        )
        network = cls(
            *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )
        # Give the update gates a negative bias so the state retains several bytes from the start of training.
        network.inputs[0] -= 0.5
        return network

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the probability of each class at each position of each window."""
        return self._softmax(self._states(symbols)[:, 1:])

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy over non-padding bytes by backpropagation through time."""
        tape: list[tuple[np.ndarray, np.ndarray]] = []
        states = self._states(symbols, tape)
        valid_mask = symbols != PADDING
        grad_logits = self._softmax(states[:, 1:])
        grad_logits[labels, :, np.arange(len(labels))] -= 1
        grad_logits *= valid_mask / valid_mask.sum()
        grad_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]]).reshape(
            2, len(grad_logits), -1
        )
        grad_from_outputs = (grad_by_direction.swapaxes(1, 2) @ self.outputs).reshape(
            states[:, 1:].shape
        )

        hidden_size = states.shape[-1]
        grad_input_proj = np.empty((len(symbols), *tape[0][0].shape), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[:, 0])
        for position in reversed(range(len(symbols))):
            (update, reset, candidate), candidate_proj = tape[position]
            prev_state = states[:, position]
            grad_gates = grad_input_proj[position]
            grad_state += grad_from_outputs[:, position]
            grad_gates[2] = grad_state * update * (1 - candidate * candidate)
            grad_gates[1] = grad_gates[2] * candidate_proj * 2 * reset * (1 - reset)
            grad_gates[0] = (
                grad_state * (candidate - prev_state) * 2 * update * (1 - update)
            )
            grad_hidden_proj = grad_gates.copy()
            grad_hidden_proj[2] *= reset
            grad_recurrent += prev_state.swapaxes(1, 2) @ grad_hidden_proj
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        flat_indices = _get_input_weight_indices(symbols)[
            ..., None
        ] * hidden_size + np.arange(hidden_size)
        grad_inputs = np.bincount(
            flat_indices.ravel(), grad_input_proj.ravel(), self.inputs.size
        ).reshape(self.inputs.shape)
        grad_outputs = grad_by_direction @ states[:, 1:].reshape(2, -1, hidden_size)
        return Network(
            grad_inputs.astype(states.dtype),
            grad_recurrent,
            grad_outputs,
            grad_logits.sum(axis=(1, 2), keepdims=True),
        )

    def _states(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return each direction's initial hidden state and its state after every byte, in processing order."""
        seq_len, batch_size = symbols.shape
        embeddings = self.inputs.reshape(-1, self.inputs.shape[-1])
        states = np.empty(
            (2, seq_len + 1, batch_size, embeddings.shape[1]), embeddings.dtype
        )
        states[:, 0] = 0
        for position, indices in enumerate(_get_input_weight_indices(symbols)):
            prev_state = states[:, position]
            next_state = states[:, position + 1]
            gates = embeddings.take(indices, axis=0, mode="clip")
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates, candidate = gates[:2], gates[2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += np.multiply(gates[1], hidden_proj[2], out=hidden_proj[0])
            np.tanh(candidate, out=candidate)
            delta = np.subtract(candidate, prev_state, out=hidden_proj[0])
            delta *= gates[0]
            np.add(prev_state, delta, out=next_state)
            if tape is not None:
                tape.append((gates, hidden_proj[2]))
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        _, seq_len, batch_size, hidden_size = states.shape
        forward, backward = (
            (weights @ direction_states.reshape(-1, hidden_size).T).reshape(
                -1, seq_len, batch_size
            )
            for weights, direction_states in zip(self.outputs, states)
        )
        scores = forward + backward[:, ::-1] + self.bias
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores


def _get_input_weight_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the row index into the flattened input weights for each position, gate, direction and window."""
    return np.stack([symbols, symbols[::-1]], axis=1)[
        :, None
    ] + _VOCAB_SIZE * np.arange(6).reshape(3, 2, 1)
