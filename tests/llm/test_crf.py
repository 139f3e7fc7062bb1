"""Test CRF inference against brute force, BiLSTM gradients against finite differences, and sampling."""

from itertools import pairwise, product

import numpy as np
import pytest

from quadflow.llm import crf
from quadflow.llm.bilstm import BiLstm
from quadflow.llm.fitting import MAX_LABELS, SampleLimits

OFFSETS = np.array([0, 0, 3, 4, 9, 9, 11])


def enumerate_paths(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    paths = np.array(list(product(range(len(transitions)), repeat=len(emissions))))
    scores = emissions[np.arange(len(emissions)), paths].sum(1) + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(1)
    return paths, np.exp(scores) / np.exp(scores).sum()


def test_inference_matches_brute_force():
    rng = np.random.default_rng(1)
    emissions = rng.normal(0, 2, (11, 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    best_labels = []
    for start, end in pairwise(np.unique(OFFSETS)):
        paths, probabilities = enumerate_paths(emissions[start:end], transitions)
        best_labels += paths[probabilities.argmax()].tolist()
        for path, probability in zip(paths, probabilities):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = crf.forward_backward(emissions, transitions, OFFSETS)
    assert np.allclose(posterior.marginals, marginals) and np.allclose(
        posterior.transitions, transition_counts
    )
    assert crf.viterbi(emissions, transitions, OFFSETS).tolist() == best_labels


def test_long_sequence_with_extreme_scores_is_numerically_stable():
    emissions = np.random.default_rng(2).normal(0, 5000, (20_000, 2))
    assert np.allclose(
        crf.forward_backward(
            emissions, 9 * np.eye(2), np.array([0, 20_000])
        ).marginals.sum(axis=1),
        1,
    )


def test_bilstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    network = BiLstm(
        *[
            parameter.astype(np.float64)
            for parameter in BiLstm.untrained(5, 3, 4, 2, rng)
        ]
    )
    symbols = rng.integers(5, size=(7, 2))
    weights = rng.normal(size=(7, 3, 2))
    for parameter, gradient in zip(
        network, network.scores_with_gradient(symbols)[1](weights)
    ):
        direction = rng.normal(size=parameter.shape)
        baseline = (network.scores(symbols) * weights).sum()
        parameter += 1e-7 * direction
        finite_difference = (
            (network.scores(symbols) * weights).sum() - baseline
        ) / 1e-7
        assert finite_difference == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(20_000).selectExpr(
        "repeat(string(id), 10) AS text", "nullif(least(id % 50, 2), 0) AS label"
    )
    sampled_rows = SampleLimits(rows=100).draw(df)
    assert sorted(row.label for row in sampled_rows) == [1] * 50 + [2] * 50
    assert SampleLimits(rows=100).draw(df.repartition(7)) == sampled_rows
    assert (
        800
        < sum(len(row.text) for row in SampleLimits(rows=100, text_bytes=1000).draw(df))
        <= 1000
    )
    with pytest.raises(ValueError, match="labels"):
        SampleLimits().draw(
            spark.range(MAX_LABELS + 1).selectExpr("'' AS text", "id AS label")
        )
