"""Batched inference for linear-chain conditional random fields over variable-length sequences.

`emissions` has one row of label scores per position, `transitions[a, b]` scores label b following label a, and
`offsets` marks the sequence boundaries. Each timestep is vectorised over all sequences that are long enough.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from quadflow.llm import ragged


class Posterior(NamedTuple):
    """Marginal label probabilities per position, and expected transition counts summed over all sequences."""

    marginals: np.ndarray
    transitions: np.ndarray


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Compute the exact posterior. Each timestep is rescaled for numerical stability at any sequence length."""
    order, steps = _pack_by_timestep(offsets)
    factors = emissions[order].astype(np.float64)
    np.exp(factors - factors.max(axis=1, keepdims=True), out=factors)
    exp_transitions = np.exp(transitions - transitions.max(), dtype=np.float64)
    ones = np.ones((len(transitions), 1))

    forward = factors / (factors @ ones)
    for prev, curr in steps:
        unscaled = forward[prev] @ exp_transitions * factors[curr]
        scale = unscaled @ ones
        forward[curr] = unscaled / scale
        factors[curr] /= scale

    backward = np.ones_like(forward)
    pair_sums = np.zeros_like(exp_transitions)
    for prev, curr in reversed(steps):
        weighted_backward = factors[curr] * backward[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        pair_sums += forward[prev].T @ weighted_backward

    marginals = factors
    marginals[order] = forward * backward
    return Posterior(marginals, pair_sums * exp_transitions)


def likelihood_gradient(
    emissions: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the labels' negative log-likelihood with respect to emissions and transitions."""
    grad_emissions, grad_transitions = forward_backward(emissions, transitions, offsets)
    grad_emissions[np.arange(len(labels)), labels] -= 1
    non_start_indices = np.setdiff1d(np.arange(len(labels)), offsets)
    np.subtract.at(
        grad_transitions, (labels[non_start_indices - 1], labels[non_start_indices]), 1
    )
    return grad_emissions, grad_transitions


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the most likely label path for each sequence."""
    order, steps = _pack_by_timestep(offsets)
    best_scores = emissions[order].astype(np.float64)
    for prev, curr in steps:
        best_scores[curr] += (best_scores[prev, :, None] + transitions).max(axis=1)

    packed_labels = best_scores.argmax(axis=1)
    for prev, curr in reversed(steps):
        packed_labels[prev] = (
            best_scores[prev] + transitions.T[packed_labels[curr]]
        ).argmax(axis=1)
    labels = np.empty_like(packed_labels)
    labels[order] = packed_labels
    return labels


def _pack_by_timestep(
    offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return time-major indices (longest sequence first) and (previous, current) slices for each step after the first."""
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    starts = ragged.lengths_to_offsets(batch_sizes)
    order = offsets[np.argsort(-lengths, kind="stable")][
        ragged.ranges(0, batch_sizes)
    ] + ragged.parent_indices(starts)
    bounds = zip(starts.tolist(), pairwise(starts[1:].tolist()))
    return order, [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, (start, end) in bounds
    ]
