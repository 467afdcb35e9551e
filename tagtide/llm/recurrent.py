"""A bidirectional GRU layer in NumPy, with forward and backward passes (Cho et al., 2014).

Sequences have the shape `(timestep, feature, batch)`. The two directions are stacked on the first
axis of every weight, so a single matrix multiplication computes both.
"""

from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _stack_directions(sequences: np.ndarray) -> np.ndarray:
    return np.stack([sequences, sequences[::-1]], axis=1)


def _sum_directions(stacked: np.ndarray) -> np.ndarray:
    return stacked[:, 0] + stacked[::-1, 1]


class BiGru(NamedTuple):
    """Weights for the update gate, reset gate, candidate state and linear output layer."""

    inputs: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    readout: np.ndarray

    @classmethod
    def random(
        cls,
        input_size: int,
        hidden_size: int,
        output_size: int,
        rng: np.random.Generator,
    ) -> "BiGru":
        """Create a layer with randomly initialised weights and zero biases."""

        def init_weights(rows: int, columns: int) -> np.ndarray:
            return rng.normal(0, columns**-0.5, (2, rows, columns)).astype(np.float32)

        gate_size = 3 * hidden_size
        bias = np.zeros((2, gate_size, 1), np.float32)
        return cls(
            init_weights(gate_size, input_size),
            init_weights(gate_size, hidden_size) / 2,
            bias,
            init_weights(output_size, hidden_size),
        )

    def forward(self, sequences: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return each timestep's output, saving activations for `backward` in `cache` if given."""
        hidden_size = self.recurrent.shape[-1]
        state = np.zeros((2, hidden_size, sequences.shape[-1]), sequences.dtype)
        outputs = []
        for x_t in _stack_directions(sequences):
            input_proj = self.inputs @ x_t + self.bias
            hidden_proj = self.recurrent @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate_proj = hidden_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * candidate_proj)
            prev_state = state
            state = candidate + update * (state - candidate)
            outputs.append(self.readout @ state)
            if cache is not None:
                cache.append(
                    (x_t, prev_state, update, reset, candidate_proj, candidate, state)
                )
        return _sum_directions(np.stack(outputs))

    def backward(
        self, cache: list, d_outputs: np.ndarray
    ) -> tuple["BiGru", np.ndarray]:
        """Backpropagate the output gradients and return the weight and input gradients."""
        d_inputs, d_recurrent, d_bias, d_readout = (
            np.zeros_like(weight) for weight in self
        )
        d_state, d_sequences = 0, []
        for activations, d_output in zip(
            cache[::-1], _stack_directions(d_outputs)[::-1], strict=True
        ):
            x_t, prev_state, update, reset, candidate_proj, candidate, state = (
                activations
            )
            d_state = d_state + self.readout.mT @ d_output
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_inputs += d_input_proj @ x_t.mT
            d_recurrent += d_hidden_proj @ prev_state.mT
            d_bias += d_input_proj.sum(axis=-1, keepdims=True)
            d_readout += d_output @ state.mT
            d_sequences.append(self.inputs.mT @ d_input_proj)
            d_state = d_state * update + self.recurrent.mT @ d_hidden_proj
        return BiGru(d_inputs, d_recurrent, d_bias, d_readout), _sum_directions(
            np.stack(d_sequences[::-1])
        )
