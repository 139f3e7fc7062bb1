"""Tests comparing the nearest-neighbour graph index with brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadflow.llm import neighbours, queries
from quadflow.llm.pruned_graph import NO_EDGE, Graph
from tests.builders import frame, rows
from tests.llm.corpora import run_reference_query, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_neighbours(
    matrix: np.ndarray, query_stride: int
) -> dict[tuple[int, int], float]:
    cosines = {
        query: l2_normalize(matrix) @ l2_normalize(matrix)[query]
        for query in range(0, len(matrix), query_stride)
    }
    return {
        (query, neighbour): row[neighbour]
        for query, row in cosines.items()
        for neighbour in np.argsort(-row)[1:6]
    }


def test_recall_and_scores_on_sample(spark, full_sample):
    matrix = np.array(
        [
            vector
            for _, vector in run_reference_query(
                full_sample, "SELECT vec_id, embedding FROM embeddings"
            )
        ]
    )
    expected = brute_force_neighbours(matrix, 50)
    actual = sorted(queries.nearest_embeddings(spark, full_sample).collect())
    assert [row.rank for row in actual] == [1, 2, 3, 4, 5] * (len(expected) // 5)
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(hits) >= 0.95 * len(expected)
    assert [row.score for row in hits] == pytest.approx(
        [expected[row.query_id, row.vec_id] for row in hits], abs=1e-12
    )


def test_recall_across_shards_and_blocks_with_near_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 100)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(9000, 32))
    matrix[::3] = matrix[0] + 0.03 * rng.normal(size=(3000, 32))
    vectors_df = frame(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    index = neighbours.build_index(vectors_df, shard_rows=3000)
    query_df = vectors_df.filter("vec_id % 40 = 0")
    assert (
        index.shards == 3
        and index.nodes.select(F.explode("vec_ids")).distinct().count() == 9000
    )

    exact_df = neighbours.exact_neighbours(index, query_df)
    assert rows(exact_df, "query_id", "vec_id") == sorted(
        brute_force_neighbours(matrix, 40)
    )
    assert (
        neighbours.recall(neighbours.nearest_neighbours(index, query_df), exact_df)
        >= 0.95
    )
    assert neighbours.recall(exact_df.filter("rank > 1"), exact_df) == pytest.approx(
        0.8
    )


def test_relaxed_pruning_keeps_more_edges_without_duplicates():
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(1500, 3))).astype(
        np.float32
    )
    strict, relaxed = (
        Graph.build(vectors, degree=16, beam=32, alpha=alpha) for alpha in (1.0, 1.5)
    )
    assert (strict.edges != NO_EDGE).sum() < (relaxed.edges != NO_EDGE).sum()
    for node, row in enumerate(relaxed.edges):
        assert len(set(row) - {node, NO_EDGE}) == (row != NO_EDGE).sum()
    assert (
        (relaxed.search(vectors, beam=8) == np.arange(1500)[:, None]).any(axis=1).all()
    )


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    vectors_df = spark.range(3000).selectExpr(
        "id AS vec_id", "array(1.0, id div 2999) AS embedding"
    )
    result_df = neighbours.nearest_neighbours(
        neighbours.build_index(vectors_df, 1000),
        vectors_df.filter("vec_id IN (2, 2999)"),
    )
    assert [row[2] for row in rows(result_df)] == [0, 1, 3, 4, 5, 0, 1, 2, 3, 4]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e300, 4e300]),
        (3, [-1e-300, 0.0]),
        (3, [0.0, 1.0]),
        (4, [1.0]),
    ]
    vectors_df = frame(
        spark,
        VECTOR_SCHEMA,
        [*enumerate(invalid_vectors, 10), (None, [1.0, 0.0]), *valid_rows],
    )
    vectors_df = with_conflicting_columns(vectors_df, "shard", "dimension", "score")
    result_df = neighbours.nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id NOT IN (2, 3)")
    )
    assert rows(result_df) == [(1, 1, 2, pytest.approx(0.6)), (1, 2, 3, 0.0)]


def test_empty_inputs_return_no_rows(spark):
    empty_df = frame(spark, VECTOR_SCHEMA, [])
    single_row_df = frame(spark, VECTOR_SCHEMA, [(1, [1.0])])
    for vectors_df, query_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert (
            neighbours.nearest_neighbours(
                neighbours.build_index(vectors_df), query_df
            ).count()
            == 0
        )
