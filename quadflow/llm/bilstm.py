"""A small bidirectional LSTM for per-symbol label scoring, with forward and backward passes in NumPy.

Arrays are time-major with the batch dimension last, so each operation is vectorised over contiguous memory. The two
directions are stacked and computed together.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np


class _StepCache(NamedTuple):
    """One timestep's inputs (embedding, previous state, 1), gates (input, forget, output, candidate) and states."""

    inputs: np.ndarray
    gates: np.ndarray
    cell: np.ndarray
    state: np.ndarray


class BiLstm(NamedTuple):
    """Model parameters: one `embedding` column per symbol, plus `gating` and `readout` matrices for each direction."""

    embedding: np.ndarray
    gating: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        vocab_size: int,
        n_labels: int,
        embed_dim: int,
        units: int,
        rng: np.random.Generator,
    ) -> "BiLstm":
        """Randomly initialise a network with embeddings of size `embed_dim` and `units` hidden units per direction."""

        def random_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        gating = random_normal(
            0.5 / (embed_dim + units) ** 0.5, 2, 4 * units, embed_dim + units + 1
        )
        # Initialise the forget gate bias to 1 so gradients flow across many timesteps from the start of training.
        gating[:, units : 2 * units, -1] = 1
        return cls(
            random_normal(1, embed_dim, vocab_size),
            gating,
            random_normal(units**-0.5, 2, n_labels, units),
            random_normal(0, n_labels, 1),
        )

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return scores of shape (timestep, label, batch) for symbols of shape (timestep, batch)."""
        return self._read_out(self._steps(symbols), symbols.shape)

    def scores_with_gradient(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], "BiLstm"]]:
        """Return the `scores` and a backward function that maps score gradients to parameter gradients."""
        steps = list(self._steps(symbols))
        cache = _StepCache(*map(np.stack, zip(*steps)))
        return self._read_out(
            iter(steps), symbols.shape
        ), lambda grad_scores: self._backward(symbols, cache, grad_scores)

    def _steps(self, symbols: np.ndarray) -> Iterator[_StepCache]:
        embed_dim = len(self.embedding)
        units = self.readout.shape[2]
        batch_size = symbols.shape[1]
        cell = state = np.zeros((2, units, batch_size), self.gating.dtype)
        for fwd_symbols, bwd_symbols in zip(symbols, symbols[::-1]):
            inputs = np.empty((2, embed_dim + units + 1, batch_size), self.gating.dtype)
            self.embedding.take(
                fwd_symbols, axis=1, out=inputs[0, :embed_dim], mode="clip"
            )
            self.embedding.take(
                bwd_symbols, axis=1, out=inputs[1, :embed_dim], mode="clip"
            )
            inputs[:, embed_dim:-1], inputs[:, -1] = state, 1

            # (1 + tanh(x)) / 2 equals sigmoid(2x), so a single tanh call covers all four gates.
            gates = (self.gating @ inputs).reshape(2, 4, units, batch_size)
            np.tanh(gates, out=gates)
            gates[:, :3] += 1
            gates[:, :3] *= 0.5
            cell = gates[:, 1] * cell + gates[:, 0] * gates[:, 3]
            state = gates[:, 2] * np.tanh(cell)
            yield _StepCache(inputs, gates, cell, state)

    def _read_out(
        self, steps: Iterator[_StepCache], shape: tuple[int, ...]
    ) -> np.ndarray:
        scores = np.tile(self.bias, (shape[0], 1, shape[1]))
        for t, step in enumerate(steps):
            fwd_scores, bwd_scores = self.readout @ step.state
            scores[t] += fwd_scores
            scores[-1 - t] += bwd_scores
        return scores

    def _backward(
        self, symbols: np.ndarray, cache: _StepCache, grad_scores: np.ndarray
    ) -> "BiLstm":
        """Compute parameter gradients using backpropagation through time."""
        embed_dim, (seq_len, _, units, batch_size) = (
            len(self.embedding),
            cache.cell.shape,
        )
        grad_outputs = np.stack([grad_scores, grad_scores[::-1]], axis=1).astype(
            self.gating.dtype
        )
        grad_states = self.readout.mT @ grad_outputs

        input_gate, forget_gate, output_gate, candidate = np.moveaxis(cache.gates, 2, 0)
        tanh_cell = np.tanh(cache.cell)
        prev_cell = np.concatenate([np.zeros_like(cache.cell[:1]), cache.cell[:-1]])
        dstate_dcell = output_gate * (1 - tanh_cell**2)
        factors = [
            (candidate, input_gate),
            (prev_cell, forget_gate),
            (tanh_cell, output_gate),
        ]
        grad_gates = [2 * factor * gate * (1 - gate) for factor, gate in factors] + [
            input_gate * (1 - candidate**2)
        ]
        grad_gates = np.stack(grad_gates, axis=2)

        grad_inputs = np.empty_like(cache.inputs)
        grad_cell = 0
        grad_recurrent = 0
        for t in reversed(range(seq_len)):
            grad_state = grad_states[t] + grad_recurrent
            grad_cell = grad_cell + grad_state * dstate_dcell[t]
            grad_gates[t] *= np.stack(
                [grad_cell, grad_cell, grad_state, grad_cell], axis=1
            )
            grad_inputs[t] = self.gating.mT @ grad_gates[t].reshape(
                2, 4 * units, batch_size
            )
            grad_cell = grad_cell * forget_gate[t]
            grad_recurrent = grad_inputs[t, :, embed_dim:-1]

        grad_embedded = grad_inputs[:, 0, :embed_dim] + grad_inputs[::-1, 1, :embed_dim]
        vocab_size = self.embedding.shape[1]
        return BiLstm(
            np.stack(
                [
                    np.bincount(
                        symbols.ravel(), grad_embedded[:, row].ravel(), vocab_size
                    )
                    for row in range(embed_dim)
                ]
            ),
            (
                grad_gates.reshape(seq_len, 2, 4 * units, batch_size) @ cache.inputs.mT
            ).sum(axis=0),
            (grad_outputs @ cache.state.mT).sum(axis=0),
            grad_scores.sum(axis=(0, 2))[:, None],
        )
