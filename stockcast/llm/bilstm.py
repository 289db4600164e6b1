"""A bidirectional LSTM that outputs a binary classification logit for each sequence element.

Sequences are concatenated along the rows of a matrix and processed as one packed batch, in both
directions at once. Each leaves the batch when it ends, so no padding or truncation is needed.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from stockcast.llm.words import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class _ForwardPass:
    """Activations for both directions. Time step ``t`` reads input rows ``visits[:, steps[t]]``."""

    visits: np.ndarray
    steps: list[slice]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """Network weights. Arrays with a leading axis of size two hold one set per direction.

    The gate order is input, forget, output, candidate. ``direct`` is a skip connection from the
    inputs to the logits. There is no bias term, so one input feature should be constant.
    """

    from_input: np.ndarray
    from_state: np.ndarray
    to_output: np.ndarray
    direct: np.ndarray

    @classmethod
    def untrained(
        cls, input_size: int, units: int, rng: np.random.Generator
    ) -> "BiLstm":
        """Initialise a network with small random weights."""
        shapes = [
            (2, input_size, 4 * units),
            (2, units, 4 * units),
            (2, units, 1),
            (input_size,),
        ]
        return cls(*(rng.normal(0, 0.15, shape).astype(np.float32) for shape in shapes))

    def logits(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the logit for each row, conditioned on its entire sequence."""
        return self._run(inputs, offsets).logits

    def gradients(
        self,
        inputs: np.ndarray,
        offsets: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray,
    ) -> tuple["BiLstm", np.ndarray]:
        """Return weighted cross-entropy gradients for the network weights and the inputs."""
        cache = self._run(inputs, offsets)
        d_logits = (sample_weights * (sigmoid(cache.logits) - targets)).astype(
            inputs.dtype
        )
        d_outputs = d_logits[cache.visits][..., None]
        d_states = d_outputs * self.to_output.mT
        d_cells = np.zeros_like(cache.cells)

        prev_steps = [
            slice(a.start, a.start + b.stop - b.start) for a, b in pairwise(cache.steps)
        ]
        prev_cells, prev_states = np.zeros((2, *cache.cells.shape), inputs.dtype)
        for prev, step in zip(prev_steps, cache.steps[1:], strict=True):
            prev_cells[:, step], prev_states[:, step] = (
                cache.cells[:, prev],
                cache.states[:, prev],
            )
        input_gate, forget_gate, output_gate, candidate = np.split(
            cache.gates, 4, axis=2
        )
        tanh_cells = np.tanh(cache.cells)
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        gate_derivatives = [
            candidate * input_gate * (1 - input_gate),
            prev_cells * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(gate_derivatives, 2)
        for prev, step in reversed(
            list(zip([None, *prev_steps], cache.steps, strict=False))
        ):
            d_state = d_states[:, step]
            d_cell = d_cells[:, step] + d_state * d_state_d_cell[:, step]
            d_gates[:, step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], 2)
            if prev is not None:
                d_states[:, prev] += d_gates[:, step] @ self.from_state.mT
                d_cells[:, prev] = d_cell * forget_gate[:, step]

        d_inputs = d_logits[:, None] * self.direct
        for rows, gradient in zip(
            cache.visits, d_gates @ self.from_input.mT, strict=True
        ):
            d_inputs[rows] += gradient
        d_weights = BiLstm(
            from_input=inputs[cache.visits].mT @ d_gates,
            from_state=prev_states.mT @ d_gates,
            to_output=cache.states.mT @ d_outputs,
            direct=d_logits @ inputs,
        )
        return d_weights, d_inputs

    def _run(self, inputs: np.ndarray, offsets: np.ndarray) -> _ForwardPass:
        row_indices, steps = _pack_sequences(offsets)
        units = self.from_state.shape[1]
        gates = inputs[row_indices] @ self.from_input
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cells, states = np.zeros((2, 2, len(inputs), units), inputs.dtype)
        cell = state = np.zeros((2, len(offsets), units), inputs.dtype)
        for step in steps:
            batch_size = step.stop - step.start
            preactivations = gates[:, step] + state[:, :batch_size] @ self.from_state
            gates[:, step, :-units] = sigmoid(preactivations[..., :-units])
            candidate[:, step] = np.tanh(preactivations[..., -units:])
            cell = (
                forget_gate[:, step] * cell[:, :batch_size]
                + input_gate[:, step] * candidate[:, step]
            )
            state = output_gate[:, step] * np.tanh(cell)
            cells[:, step], states[:, step] = cell, state
        logits = inputs @ self.direct
        for rows, outputs in zip(row_indices, states @ self.to_output, strict=True):
            logits[rows] += outputs[:, 0]
        return _ForwardPass(row_indices, steps, gates, cells, states, logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 * np.tanh(0.5 * logits) + 0.5


def _pack_sequences(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return time-major row indices per direction, longest sequence first, and a slice per step."""
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    seq_ids = np.argsort(-lengths, kind="stable")[
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ]
    time_steps = np.arange(len(batch_sizes)).repeat(batch_sizes)
    row_indices = np.stack(
        [offsets[seq_ids] + time_steps, offsets[seq_ids + 1] - 1 - time_steps]
    )
    return row_indices, [
        slice(*span) for span in pairwise(lengths_to_offsets(batch_sizes).tolist())
    ]
