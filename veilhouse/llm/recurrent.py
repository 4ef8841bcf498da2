"""Building blocks shared by both recurrent networks: weights, a GRU layer and Adam."""

import math
from collections.abc import Mapping

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


class Weights:
    """Named arrays that are views of one flat vector, ``values``."""

    def __init__(self, shapes: Shapes, values: np.ndarray | None = None):
        self.shapes, self._spans, size = shapes, {}, 0
        for name, shape in shapes.items():
            self._spans[name] = slice(size, size := size + math.prod(shape))
        self.values = np.zeros(size, np.float32) if values is None else values

    def __getitem__(self, name: str) -> np.ndarray:
        return self.values[self._spans[name]].reshape(self.shapes[name])

    def __setitem__(self, name: str, array: np.ndarray | float) -> None:
        self[name][...] = array

    def zeros_like(self) -> "Weights":
        return Weights(self.shapes, np.zeros_like(self.values))


class Gru:
    """A gated recurrent unit layer (Cho et al., 2014) that processes a batch of sequences.

    Inputs and outputs have shape (steps, batch, features). The hidden state has shape
    (features, batch), which keeps each gate contiguous in memory.
    """

    def __init__(self, name: str, n_inputs: int, n_units: int):
        self.n_units = n_units
        self.shapes = {
            f"{name}.input": (3 * n_units, n_inputs),
            f"{name}.recurrent": (3 * n_units, n_units),
            f"{name}.bias": (3 * n_units, 1),
        }

    def _parts(self, weights: Weights) -> list[np.ndarray]:
        return [weights[name] for name in self.shapes]

    def initialise(
        self, weights: Weights, rng: np.random.Generator, memory: float
    ) -> None:
        """Randomly initialise the weights.

        ``memory`` is the largest update gate bias; raising it makes units retain state longer.
        """
        w_input, w_recurrent, bias = self._parts(weights)
        for matrix in (w_input, w_recurrent):
            matrix[...] = rng.normal(0, 0.5 / math.sqrt(matrix.shape[1]), matrix.shape)
        bias[: self.n_units, 0] = np.linspace(-0.5, memory, self.n_units)

    def forward(
        self,
        weights: Weights,
        inputs: np.ndarray,
        carry_mask: np.ndarray,
        state: np.ndarray | None = None,
        tape: list | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the outputs and the final hidden state.

        A sequence's state is reset at steps where ``carry_mask`` is false. If given, ``tape``
        records the activations that `backward` needs.
        """
        w_input, w_recurrent, bias = self._parts(weights)
        n, (n_steps, batch_size, _) = self.n_units, inputs.shape
        outputs = np.empty((n_steps, batch_size, n), inputs.dtype)
        state = np.zeros((n, batch_size), inputs.dtype) if state is None else state
        for step, mask in enumerate(carry_mask.astype(inputs.dtype)):
            prev_state = state * mask
            gates = w_input @ inputs[step].T
            recurrent_proj = w_recurrent @ prev_state
            gates += bias
            update_reset = gates[: 2 * n]
            candidate = gates[2 * n :]
            update_reset += recurrent_proj[: 2 * n]
            np.tanh(update_reset, out=update_reset)
            update_reset += 1
            update_reset *= 0.5
            candidate += update_reset[n:] * recurrent_proj[2 * n :]
            np.tanh(candidate, out=candidate)
            state = prev_state - candidate
            state *= update_reset[:n]
            state += candidate
            outputs[step] = state.T
            if tape is not None:
                tape.append(
                    (inputs[step], mask, prev_state, gates, recurrent_proj[2 * n :])
                )
        return outputs, state

    def backward(
        self, weights: Weights, tape: list, d_outputs: np.ndarray, gradient: Weights
    ) -> np.ndarray:
        """Backpropagate over ``tape``, accumulate into ``gradient`` and return input gradients."""
        w_input, w_recurrent, _ = self._parts(weights)
        d_w_input, d_w_recurrent, d_bias = self._parts(gradient)
        n, (n_steps, batch_size, _) = self.n_units, d_outputs.shape
        d_inputs = np.empty((n_steps, batch_size, w_input.shape[1]), d_outputs.dtype)
        d_state = np.zeros((n, batch_size), d_outputs.dtype)
        d_gates = np.empty((3 * n, batch_size), d_outputs.dtype)
        d_update_reset = d_gates[: 2 * n]
        d_candidate = d_gates[2 * n :]
        ones = np.ones((batch_size, 1), d_outputs.dtype)
        for step in reversed(range(n_steps)):
            inputs, mask, prev_state, gates, recurrent_proj = tape[step]
            update_reset = gates[: 2 * n]
            candidate = gates[2 * n :]
            d_state += d_outputs[step].T
            d_prev_state = d_state * update_reset[:n]
            np.multiply(
                d_state - d_prev_state, 1 - candidate * candidate, out=d_candidate
            )
            np.multiply(d_state, prev_state - candidate, out=d_update_reset[:n])
            np.multiply(d_candidate, recurrent_proj, out=d_update_reset[n:])
            d_update_reset *= update_reset
            d_update_reset *= 2 - 2 * update_reset
            d_w_input += d_gates @ inputs
            d_bias += d_gates @ ones
            np.matmul(d_gates.T, w_input, out=d_inputs[step])
            d_candidate *= update_reset[n:]
            d_w_recurrent += d_gates @ prev_state.T
            d_state = w_recurrent.T @ d_gates
            d_state += d_prev_state
            d_state *= mask
        return d_inputs


def add_to_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Scatter-add ``values[i]`` into ``matrix[row_indices[i]]``; repeated indices accumulate."""
    flat_indices = row_indices.astype(np.intp)[:, None] * matrix.shape[1] + np.arange(
        matrix.shape[1]
    )
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), values.ravel())


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015).

    ``floor`` is the epsilon term: gradients far below it barely change a weight.
    """

    def __init__(self, weights: Weights, floor: float):
        self._weights = weights
        self._floor = floor
        self._n_steps = 0
        self._mean, self._square = np.zeros(
            (2, len(weights.values)), weights.values.dtype
        )

    def step(self, gradient: Weights, learning_rate: float) -> None:
        self._n_steps += 1
        self._mean += 0.1 * (gradient.values - self._mean)
        self._square += 0.01 * (gradient.values * gradient.values - self._square)
        denominator = np.sqrt(self._square / (1 - 0.99**self._n_steps)) + self._floor
        self._weights.values -= (
            learning_rate / (1 - 0.9**self._n_steps) * self._mean / denominator
        )
