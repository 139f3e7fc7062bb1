"""A character-level BiLSTM-CRF span tagger (Lample et al., "Neural architectures for NER", 2016).

Labels use BIO encoding: 0 is outside any span, 2k + 1 begins a span of kind k and 2k + 2 continues it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from quadflow.llm import crf, ragged
from quadflow.llm.bilstm import BiLstm
from quadflow.llm.fitting import optimize_adam
from quadflow.llm.texts import CharacterClass, character_classes, code_points

# Windows start every STRIDE characters and include MARGIN characters of context on each side.
STRIDE, MARGIN = 256, 32
PADDING = ord("\n")

_ASCII = 128
_EMBEDDING_WIDTH, _UNITS = 8, 12
_WINDOWS_PER_BATCH = 1024
_TRANSITION_DECAY = 3e-3


@dataclass(frozen=True)
class SpanTagger:
    """BiLSTM-CRF tagger. `network` gives per-character emission scores and `transitions` scores adjacent labels."""

    network: BiLstm
    transitions: np.ndarray

    @classmethod
    def untrained(cls, kinds: int) -> "SpanTagger":
        """Create a tagger for the given number of span kinds, initialised to predict no spans."""
        num_labels = 1 + 2 * kinds
        network = BiLstm.untrained(
            _ASCII + len(CharacterClass),
            num_labels,
            _EMBEDDING_WIDTH,
            _UNITS,
            np.random.default_rng(0),
        )
        network.bias[0] = 4
        return cls(network, np.zeros((num_labels, num_labels)))

    def train(
        self, next_batch: Callable[[], tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train by maximum likelihood on batches of symbols and labels, each with one row per window."""

        def compute_gradients() -> list[np.ndarray]:
            symbols, labels = next_batch()
            scores, backward = self.network.scores_with_gradient(
                np.ascontiguousarray(symbols.T)
            )
            emissions = scores.transpose(2, 0, 1).reshape(labels.size, -1)
            sequence_offsets = np.arange(0, labels.size + 1, labels.shape[1])
            grad_emissions, grad_transitions = crf.likelihood_gradient(
                emissions, self.transitions, sequence_offsets, labels.ravel()
            )
            grad_scores = (
                grad_emissions.reshape(*labels.shape, -1).transpose(1, 2, 0)
                / labels.size
            )
            # Weight decay keeps transition scores small relative to emissions, which lets `spans` skip plain text.
            return [
                *backward(grad_scores),
                grad_transitions / labels.size + _TRANSITION_DECAY * self.transitions,
            ]

        optimize_adam(
            [*self.network, self.transitions], compute_gradients, steps, rate=0.03
        )

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Return the text index, kind, start and end of each span on the Viterbi path of each full text.

        The network runs on overlapping windows, and each character is scored by the window whose central region
        contains it. Decoding runs across windows, so a span may cross any number of window boundaries. Positions where
        the outside label leads by more than any transition could offset are pruned, and only the remaining segments
        are decoded.
        """
        symbols, offsets = to_symbols(texts)
        positions, emissions = self._open_positions(symbols, offsets)
        segment_starts = ragged.changes(
            positions - np.arange(len(positions)), np.searchsorted(positions, offsets)
        )
        segment_offsets = np.append(segment_starts, len(positions))
        emissions[segment_starts] += self.transitions[0]
        emissions[segment_offsets[1:] - 1] += self.transitions[:, 0]
        labels = crf.viterbi(emissions, self.transitions, segment_offsets)

        kinds = (labels - 1) // 2
        starts = np.union1d(
            ragged.changes(kinds, segment_offsets), np.flatnonzero(labels % 2)
        )
        starts, lengths = (
            starts[labels[starts] > 0],
            np.diff(starts, append=len(labels))[labels[starts] > 0],
        )
        text_indices = np.searchsorted(offsets, positions[starts], "right") - 1
        starts_in_text = positions[starts] - offsets[text_indices]
        return zip(
            text_indices.tolist(),
            kinds[starts].tolist(),
            starts_in_text.tolist(),
            (starts_in_text + lengths).tolist(),
        )

    def _open_positions(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate positions where the Viterbi path may be inside a span, and their emission scores."""
        lengths = np.diff(offsets)
        window_counts = -(-lengths // STRIDE)
        text_indices = np.repeat(np.arange(len(lengths)), window_counts)
        starts_in_text = ragged.ranges(0, window_counts) * STRIDE
        starts = offsets[text_indices] + starts_in_text
        remaining = lengths[text_indices] - starts_in_text
        padded = np.pad(symbols, (MARGIN, STRIDE + MARGIN))
        windows = np.lib.stride_tricks.sliding_window_view(padded, STRIDE + 2 * MARGIN)
        relative_positions = np.arange(-MARGIN, STRIDE + MARGIN)[:, None]

        transitions = self.transitions
        max_gains = (
            (transitions - transitions[:, :1]).max(axis=0)
            + (transitions - transitions[:1]).max(axis=1)
        ).astype(np.float32)
        positions = [np.empty(0, np.int64)]
        emissions = [np.empty((0, len(transitions)))]
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            in_bounds = (relative_positions >= -starts_in_text[batch]) & (
                relative_positions < remaining[batch]
            )
            scores = self.network.scores(
                np.where(in_bounds, windows[starts[batch]].T, PADDING)
            )[MARGIN:-MARGIN]
            is_candidate = np.stack(
                [
                    (step_scores[1:] + max_gains[1:, None]).max(axis=0)
                    >= step_scores[0]
                    for step_scores in scores
                ]
            )
            window_indices, steps = np.nonzero(
                (is_candidate & in_bounds[MARGIN:-MARGIN]).T
            )
            positions.append(starts[batch][window_indices] + steps)
            emissions.append(scores[steps, :, window_indices])
        return np.concatenate(positions), np.concatenate(emissions)


def to_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as input symbols and offsets: ASCII is lowercased, digits map to "0" and the rest to their class."""
    codepoints, offsets = code_points(texts)
    return _build_symbol_table().take(codepoints, mode="clip"), offsets


@cache
def _build_symbol_table() -> np.ndarray:
    classes = character_classes(np.arange(0x10000))
    symbols = _ASCII + classes
    symbols[:_ASCII] = list(bytes(range(_ASCII)).lower())
    symbols[classes == CharacterClass.DIGIT] = ord("0")
    return symbols
