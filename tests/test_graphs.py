"""Tests comparing the graph algorithms with brute-force reference implementations."""

import random
from unittest.mock import Mock

import numpy as np
import pytest

from quadflow.operators import graphs
from quadflow.plans import structure
from quadflow.sources.scratch import materialize
from tests.builders import frame, rows
from tests.comparison import fetch_rows


def generate_graph_edges(seed: int) -> list[tuple[str, str]]:
    """Generate sparse random edges, a long cycle, a chain of two-node cycles and a high-degree hub."""
    rng = random.Random(seed)
    edges = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(55)]
    edges += [(f"ring{index}", f"ring{(index + 1) % 11}") for index in range(11)]
    edges += [
        pair
        for n in range(4)
        for pair in [(f"a{n}", f"b{n}"), (f"b{n}", f"a{n}"), (f"b{n}", f"a{n + 1}")]
    ]
    edges += [
        pair
        for n in range(30)
        for pair in [(f"in{n}", "hub"), ("hub", f"out{n}"), (f"out{n}", "end")]
    ]
    return sorted(set(edges))


def compute_shortest_distances(
    edges: list[tuple[str, str]],
) -> dict[tuple[str, str], int]:
    """Compute all-pairs shortest distances by breadth-first search, including zero-length paths."""
    distances = {(node, node): 0 for edge in edges for node in edge}
    frontier = list(distances)
    while frontier:
        depth = distances[frontier[0]] + 1
        frontier = list(
            {
                (start, target)
                for start, end in frontier
                for source, target in edges
                if source == end
            }
            - distances.keys()
        )
        distances |= dict.fromkeys(frontier, depth)
    return distances


def materialize_edges(spark, edges):
    return materialize(frame(spark, "source string, target string", edges))


def group_nodes_by_component(components_df) -> set[frozenset]:
    assignments = rows(components_df)
    return {
        frozenset(
            node for node, node_component in assignments if node_component == component
        )
        for _, component in assignments
    }


def test_shortest_paths(spark):
    expected = sorted(
        (*pair, distance)
        for pair, distance in compute_shortest_distances(
            generate_graph_edges(1)
        ).items()
        if distance
    )
    assert (
        rows(graphs.shortest_paths(materialize_edges(spark, generate_graph_edges(1))))
        == expected
    )


def test_nearest_origins(spark):
    origins, nearest = ["in3", "in4", "n1", "n2", "n3", "ring0", "a1"], {}
    for (start, end), distance in compute_shortest_distances(
        generate_graph_edges(2)
    ).items():
        if start in origins:
            nearest[end] = min(nearest.get(end, (distance, start)), (distance, start))
    nearest |= {origin: (0, origin) for origin in origins}
    result_df = graphs.nearest_origins(
        frame(spark, "node string", [(node,) for node in origins]),
        materialize_edges(spark, generate_graph_edges(2)),
    )
    assert rows(result_df) == sorted((node, *best) for node, best in nearest.items())


def test_strongly_connected_components(spark):
    edges = generate_graph_edges(3)
    distances = compute_shortest_distances(edges)
    cyclic_nodes = {source for source, target in edges if (target, source) in distances}
    mutually_reachable = {pair for pair in distances if pair[::-1] in distances}
    expected = {
        frozenset(
            other for other in cyclic_nodes if (node, other) in mutually_reachable
        )
        for node in cyclic_nodes
    }
    assert (
        group_nodes_by_component(
            graphs.strongly_connected_components(materialize_edges(spark, edges))
        )
        == expected
    )


def test_connected_components(spark):
    edges = [
        (source, target)
        for source, target in generate_graph_edges(4)
        if source != target
    ]
    distances = compute_shortest_distances(edges + [edge[::-1] for edge in edges])
    expected = {
        frozenset(end for start, end in distances if start == node) for node, _ in edges
    }
    assert (
        group_nodes_by_component(
            graphs.connected_components(materialize_edges(spark, edges))
        )
        == expected
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    materialize_spy = Mock(wraps=graphs.materialize_measured)
    monkeypatch.setattr(graphs, "materialize_measured", materialize_spy)
    chain_df = materialize_edges(
        spark, [(str(index), str(index + 1)) for index in range(3_000)]
    )
    result_df = graphs.nearest_origins(frame(spark, "node string", [("0",)]), chain_df)
    assert dict(rows(result_df, "node", "distance")) == {
        str(index): index for index in range(3_001)
    }
    assert materialize_spy.call_count <= 13


def test_link_rank_matches_power_iteration(large, awkward):
    nodes = [
        key
        for (key,) in fetch_rows(
            awkward, "SELECT resource_key FROM resources WHERE alive ORDER BY ALL"
        )
    ]
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in fetch_rows(
        awkward, "SELECT * FROM links WHERE resource_key <> target_key"
    ):
        if source in nodes and target in nodes:
            adjacency[nodes.index(source), nodes.index(target)] = 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(nodes)
    )
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(20):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transitions

    keys, actual_scores, incoming, outgoing = map(
        list, zip(*rows(structure.link_rank(large, awkward)))
    )
    assert adjacency.sum() > 5
    assert (keys, incoming, outgoing) == (
        nodes,
        adjacency.sum(axis=0).tolist(),
        adjacency.sum(axis=1).tolist(),
    )
    assert actual_scores == pytest.approx(scores.tolist(), rel=1e-12)
