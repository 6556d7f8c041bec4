"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that classifies each byte.

Inputs have shape (time, segment). Both directions are computed in the same vectorised operations,
along a leading axis of size two.
"""

from typing import NamedTuple

import numpy as np

# Padding token for a text's last segment. Its input weights stay zero, preserving a zero state.
PADDING = 256

_VOCAB_SIZE = PADDING + 1


class Network(NamedTuple):
    """Bidirectional GRU weights. The gate axis is ordered update, reset, candidate."""

    inputs: np.ndarray  # (gate, direction * token, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, label, unit)

    @classmethod
    def random(cls, num_labels: int, units: int, rng: np.random.Generator) -> "Network":
        """Create a network with randomly initialised weights."""
        shapes = (
            (3, 2 * _VOCAB_SIZE, units),
            (3, 2, units, units),
            (2, num_labels, units),
        )
        network = cls(
            *(rng.normal(0, units**-0.5, shape).astype("f4") for shape in shapes)
        )
        network.inputs[:, PADDING::_VOCAB_SIZE] = 0
        return network

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return label probabilities at each position, with shape (time, label, segment)."""
        return self._label(self._run(_bidirectional_input_indices(tokens))[1:], tokens)

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        indices = _bidirectional_input_indices(tokens)
        cache = []
        states = self._run(indices, cache)
        non_padding_mask = tokens != PADDING
        d_logits = self._label(states[1:], tokens)
        d_logits[:, labels, np.arange(len(labels))] -= non_padding_mask
        d_logits = np.stack((d_logits, d_logits[::-1]), axis=1) / int(
            non_padding_mask.sum()
        )
        d_output_states = d_logits.swapaxes(2, 3) @ self.outputs

        recurrent_transposed = np.ascontiguousarray(self.recurrent.swapaxes(2, 3))
        d_gate_inputs = np.empty((3, *states[1:].shape), dtype=states.dtype)
        d_recurrent_weights = np.zeros_like(self.recurrent)
        d_state = 0
        for t in reversed(range(len(tokens))):
            (update, reset, candidate), gated_hidden_proj = cache[t]
            d_state = d_state + d_output_states[t]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[t]) * update * (1 - update) * 2
            d_reset = d_candidate * gated_hidden_proj * (1 - reset) * 2
            d_gates = d_gate_inputs[:, t] = np.stack((d_update, d_reset, d_candidate))
            d_gates[2] *= reset
            d_recurrent_weights += states[t].swapaxes(1, 2) @ d_gates
            d_state = d_state * (1 - update) + (d_gates @ recurrent_transposed).sum(
                axis=0
            )

        units = self.inputs.shape[2]
        flat_indices = (indices[..., None] * units + np.arange(units)).ravel()
        gradient_sums = [
            np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
            for d_gate in d_gate_inputs
        ]
        d_input_weights = np.reshape(gradient_sums, self.inputs.shape).astype(
            states.dtype
        )
        d_input_weights[:, PADDING::_VOCAB_SIZE] = 0
        return Network(
            d_input_weights, d_recurrent_weights, (d_logits @ states[1:]).sum(axis=0)
        )

    def _run(self, indices: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass, returning the initial hidden state and the state after each token.

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        shape = len(indices) + 1, *indices.shape[1:], self.inputs.shape[2]
        states = np.empty(shape, dtype=self.inputs.dtype)
        states[0] = 0
        for index, state, next_state in zip(indices, states, states[1:]):
            gates = self.inputs.take(index, axis=1)
            hidden_proj = state @ self.recurrent
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is much faster.
            sigmoid_gates = gates[:2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            update, reset, candidate = gates
            hidden_proj[2] *= reset
            candidate += hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, state, out=next_state)
            next_state *= update
            next_state += state
            if cache is not None:
                cache.append((gates, hidden_proj[2]))
        return states

    def _label(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Apply the softmax output layer, masking padded positions to zero."""
        direction_logits = self.outputs @ states.swapaxes(2, 3)
        scores = direction_logits[:, 0] + direction_logits[::-1, 1]
        scores -= scores.max(axis=1, keepdims=True, initial=-np.inf)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        scores *= (tokens != PADDING)[:, None]
        return scores


def _bidirectional_input_indices(tokens: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (time, direction, segment)."""
    return np.stack((tokens, tokens[::-1] + _VOCAB_SIZE), axis=1).astype(
        np.intp, order="C"
    )
