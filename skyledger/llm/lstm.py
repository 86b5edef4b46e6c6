"""A NumPy bidirectional LSTM for binary sequence labelling that outputs one logit per element."""

from __future__ import annotations

import io
from collections.abc import Callable
from itertools import pairwise

import numpy as np

from skyledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

Weights = dict[str, np.ndarray]


class BiLSTM:
    """A dense embedding layer feeding forward and backward LSTMs, with a linear output layer over all three.

    Batches are ragged: the concatenated rows of all sequences, plus their offsets. There is no padding, so a very long
    sequence adds no work for the others. The first axis of the LSTM weights is the direction.
    """

    def __init__(self, weights: Weights):
        self.weights = weights

    @staticmethod
    def untrained(
        input_size: int, rng: np.random.Generator, embedding: int = 32, hidden: int = 16
    ) -> BiLSTM:
        """Create a randomly initialized network for rows with ``input_size`` features."""

        def init_normal(*shape: int, scale: float) -> np.ndarray:
            return (scale * rng.standard_normal(shape)).astype(np.float32)

        weights = {
            "embed": init_normal(input_size, embedding, scale=0.1),
            "embed_bias": init_normal(embedding, scale=0),
            "input": init_normal(2, embedding, 4 * hidden, scale=embedding**-0.5),
            "recurrent": init_normal(2, hidden, 4 * hidden, scale=hidden**-0.5),
            "gate_bias": init_normal(2, 1, 4 * hidden, scale=0),
            "read": init_normal(embedding + 2 * hidden, scale=0.1),
            "read_bias": init_normal(1, scale=0),
        }
        # Gate order is input, forget, output, candidate. A forget bias of 1 makes the cell retain its state initially.
        weights["gate_bias"][..., hidden : 2 * hidden] = 1
        return BiLSTM(weights)

    def to_bytes(self) -> bytes:
        """Serialize the weights in NumPy's ``.npz`` format."""
        stream = io.BytesIO()
        np.savez(stream, **self.weights)
        return stream.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> BiLSTM:
        """Deserialize a network written by :meth:`to_bytes`."""
        return BiLSTM(dict(np.load(io.BytesIO(data))))

    def log_odds(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one logit per input row, conditioned on its whole sequence."""
        return self._forward(inputs, offsets)[0]

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        logits, backward = self._forward(inputs, offsets)
        return backward((_sigmoid(logits) - labels) / len(labels))

    def train(
        self,
        inputs: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
        epochs: int,
        batch_size: int = 24,
        learning_rate: float = 0.02,
        weight_decay: float = 0.02,
    ) -> None:
        """Fit the weights with AdamW and linear learning rate decay, batching sequences of similar length."""
        lengths = np.diff(offsets)
        batches = np.array_split(
            np.argsort(lengths, kind="stable"), -(-len(lengths) // batch_size)
        )
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        batch_order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(epochs)]
        )
        for step, batch_idx in enumerate(batch_order, 1):
            row_idx = concat_ranges(
                offsets[batches[batch_idx]], lengths[batches[batch_idx]]
            )
            grads = self.gradients(
                inputs[row_idx],
                lengths_to_offsets(lengths[batches[batch_idx]]),
                labels[row_idx],
            )
            step_size = learning_rate * (1.02 - step / len(batch_order))
            for name, grad in grads.items():
                exp_avg[name] += 0.1 * (grad - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-5)
                )
                self.weights[name] -= step_size * (
                    update + weight_decay * self.weights[name]
                )

    def _forward(
        self, inputs: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
        """Return the logits and a backward function that maps logit gradients to weight gradients."""
        weights = self.weights
        dim = self.weights["recurrent"].shape[1]
        order, steps = _time_major(offsets)
        direction = np.arange(2)[:, None]

        embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])
        gates = embedded[order] @ weights["input"] + weights["gate_bias"]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        states, cell_tanh, prev_states, prev_cells = np.zeros(
            (4, 2, len(inputs), dim), gates.dtype
        )
        state = cell = np.zeros((2, len(offsets) - 1, dim), gates.dtype)
        for step in steps:
            n_active = step.stop - step.start
            prev_states[:, step], prev_cells[:, step] = (
                state[:, :n_active],
                cell[:, :n_active],
            )
            preact = gates[:, step] + prev_states[:, step] @ weights["recurrent"]
            gates[:, step, : 3 * dim], candidate[:, step] = _sigmoid(
                preact[..., : 3 * dim]
            ), np.tanh(preact[..., 3 * dim :])
            cell = (
                forget_gate[:, step] * prev_cells[:, step]
                + input_gate[:, step] * candidate[:, step]
            )
            cell_tanh[:, step] = np.tanh(cell)
            state = states[:, step] = output_gate[:, step] * cell_tanh[:, step]
        context = np.empty_like(states)
        context[direction, order] = states
        features = np.concatenate([embedded, *context], axis=1)

        def backward(d_logits: np.ndarray) -> Weights:
            d_embedded, *d_context = np.split(
                np.outer(d_logits, weights["read"]), [-2 * dim, -dim], axis=1
            )
            d_states = np.stack(d_context)[direction, order]
            d_gates = np.concatenate(
                [(gates * (1 - gates))[..., : 3 * dim], 1 - candidate**2], axis=2
            )
            d_gates *= np.concatenate(
                [candidate, prev_cells, cell_tanh, input_gate], axis=2
            )
            d_state_d_cell = output_gate * (1 - cell_tanh**2)
            d_state_next, d_cell_next = np.zeros(
                (2, 2, len(offsets) - 1, dim), gates.dtype
            )
            for step in reversed(steps):
                n_active = step.stop - step.start
                d_state = d_states[:, step] + d_state_next[:, :n_active]
                d_cell = d_state * d_state_d_cell[:, step] + d_cell_next[:, :n_active]
                d_gates[:, step] *= np.concatenate(
                    [d_cell, d_cell, d_state, d_cell], axis=2
                )
                d_state_next[:, :n_active] = d_gates[:, step] @ weights["recurrent"].mT
                d_cell_next[:, :n_active] = d_cell * forget_gate[:, step]
            for row_idx, d_input in zip(order, d_gates @ weights["input"].mT):
                d_embedded[row_idx] += d_input
            d_embedded *= 1 - embedded**2
            return {
                "embed": inputs.T @ d_embedded,
                "embed_bias": d_embedded.sum(axis=0),
                "input": embedded[order].mT @ d_gates,
                "recurrent": prev_states.mT @ d_gates,
                "gate_bias": d_gates.sum(axis=1, keepdims=True),
                "read": d_logits @ features,
                "read_bias": d_logits.sum(keepdims=True),
            }

        return features @ weights["read"] + weights["read_bias"], backward


def _time_major(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the time-major row order for each direction, and the slice of that order for each time step.

    Each step is sorted by descending sequence length, so its active sequences are a prefix of the previous step's.
    """
    seq_idx = offsets_to_row_indices(offsets)
    step = np.arange(offsets[-1]) - offsets[seq_idx]
    forward = np.lexsort((-np.diff(offsets)[seq_idx], step))
    backward = (offsets[seq_idx + 1] - 1 - step)[forward]
    return np.stack([forward, backward]), [
        slice(*span)
        for span in pairwise(lengths_to_offsets(np.bincount(step)).tolist())
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
